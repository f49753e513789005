-- Every line's time under the strict reading.
WITH parts AS (
    SELECT seq, unnest(regexp_extract(
        order_date_time,
        '^(\d{4}-\d\d-\d\d|\d{8}|\d{4}-W\d\d-\d)'
        || '(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?'
        || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?$',
        ['d', 'h', 'm', 's', 'fraction', 'sign', 'oh', 'om']))
    FROM stripped_lines
), instants AS (
    SELECT seq,
           CASE WHEN d NOT LIKE '%W%' THEN try_strptime(replace(d, '-', ''), '%Y%m%d')
                WHEN strftime(try_strptime(d, '%G-W%V-%u'), '%G-W%V-%u') = d
                THEN try_strptime(d, '%G-W%V-%u') END
           + to_seconds(('0' || h)::INT * 3600 + ('0' || m)::INT * 60 + ('0' || s)::INT)
           + to_microseconds(rpad(fraction, 6, '0')::BIGINT)
           - to_minutes((sign || '1')::INT * (('0' || oh)::INT * 60 + ('0' || om)::INT)) AS instant,
           d NOT LIKE '0000%' AND h < '24' AND m < '60' AND s < '60'
           AND oh < '24' AND om < '60' AS possible
    FROM parts
)
SELECT seq, CASE WHEN possible AND year(instant) BETWEEN 1 AND 9999 THEN instant END AS order_time
FROM instants
