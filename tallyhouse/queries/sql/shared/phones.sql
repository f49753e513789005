-- The three readings of every feed row's phone.
SELECT feed, seq,
       regexp_replace(regexp_replace(mobile_number, '[ -]', '', 'g'), '^\+?0*', '')
           AS phone_or_null,
       CASE WHEN raw_phone IS NOT NULL THEN coalesce(phone_or_null, '') END AS phone_full,
       nullif(right(phone_full, 10), '') AS phone_last10
FROM (SELECT 'customers' AS feed, seq, raw_phone, mobile_number FROM stripped_customers
      UNION ALL
      SELECT 'orders', seq, raw_phone, mobile_number FROM stripped_lines)
