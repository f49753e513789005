-- Every order line, typed, with its error.
WITH numbers AS (
    SELECT *,
           regexp_extract(coalesce(sku_count, '0'), '^[+-]?\d+$') AS count_text,
           regexp_extract(coalesce(total_amount, '0'),
                          '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS amount_text,
           coalesce(order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount)
               IS NULL AS is_empty
    FROM stripped_lines
), typed AS (
    SELECT seq, file_id, received_at, order_id, sku_id, phone_or_null, is_empty,
           phone_last10 AS mobile_number,
           date_trunc('second', order_time) AS order_date_time,
           try_cast(count_text AS INTEGER) AS sku_count,
           try_cast(round(try_cast(amount_text AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2))
               AS total_amount,
           try_cast(amount_text AS DOUBLE) AS amount_double
    FROM numbers JOIN iso_times USING (seq) JOIN phones USING (seq)
    WHERE feed = 'orders'
)
SELECT *,
       CASE WHEN is_empty THEN 'empty_line'
            WHEN sku_count IS NULL THEN 'bad_count'
            WHEN total_amount IS NULL THEN 'bad_amount' END AS error
FROM typed
