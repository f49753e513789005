WITH keyed AS (
    SELECT unnest(['customer_id', 'mobile_number']) AS key_name,
           unnest([customer_id, mobile_number]) AS key_value,
           [customer_id, customer_name, mobile_number, region] AS content
    FROM valid_customers
    UNION ALL
    SELECT 'order_id', order_id, [mobile_number, order_date_time::TEXT, order_total::TEXT]
    FROM headers
)
SELECT key_name, key_value, count(*) AS row_count, count(DISTINCT content) AS variant_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING count(*) > 1
