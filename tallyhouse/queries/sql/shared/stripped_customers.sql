-- The customer feed without outer white space, and with null for empty text.
SELECT seq, file_id, received_at, mobile_number AS raw_phone, region AS raw_region,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (seq, file_id, received_at)),
                             '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
FROM customer_feed
