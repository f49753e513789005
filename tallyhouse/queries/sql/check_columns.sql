WITH cells AS (
    SELECT 'customer_feed' AS table_name, seq, column_name, value
    FROM stripped_customers UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (customer_id, customer_name, mobile_number, region))
    UNION ALL
    SELECT 'order_feed', seq, column_name, value
    FROM stripped_lines UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount))
), fields (table_name, column_name, max_length) AS (
    VALUES ('customer_feed', 'customer_id', 64), ('customer_feed', 'customer_name', 200),
           ('customer_feed', 'mobile_number', 32), ('customer_feed', 'region', 100),
           ('order_feed', 'order_id', 64), ('order_feed', 'mobile_number', 32),
           ('order_feed', 'order_date_time', NULL), ('order_feed', 'sku_id', 64),
           ('order_feed', 'sku_count', NULL), ('order_feed', 'total_amount', NULL)
)
SELECT table_name, column_name, count(seq) AS row_count,
       count(seq) FILTER (value IS NULL) AS missing_count,
       count(*) FILTER (length(value) > max_length) AS too_long_count,
       count(value) FILTER (CASE column_name
           WHEN 'order_date_time' THEN order_time IS NULL
           WHEN 'sku_count' THEN try_cast(regexp_extract(value, '^[+-]?\d+$') AS INT) IS NULL
           WHEN 'total_amount' THEN try_cast(round(try_cast(
               regexp_extract(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
               AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) IS NULL END) AS invalid_count,
       coalesce(max(length(value)), 0)::INT AS max_length
FROM fields LEFT JOIN cells USING (table_name, column_name) LEFT JOIN iso_times USING (seq)
GROUP BY table_name, column_name
