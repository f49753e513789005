WITH held AS (
    SELECT customer_id, unnest(['last10', 'full', 'customers_only']) AS phone_rule,
           unnest([phone_last10, phone_full, phone_full]) AS phone
    FROM valid_customers JOIN phones USING (seq)
    WHERE feed = 'customers'
), used AS (
    SELECT seq, unnest(['last10', 'full', 'customers_only']) AS phone_rule,
           nullif(unnest([phone_last10, phone_full, mobile_number]), '') AS phone
    FROM stripped_lines JOIN phones USING (seq)
    WHERE feed = 'orders'
), matches AS (
    SELECT phone_rule, count(DISTINCT customer_id) AS customers
    FROM used LEFT JOIN held USING (phone_rule, phone)
    GROUP BY phone_rule, seq
)
SELECT phone_rule, count(*) FILTER (customers = 0) AS unmatched_lines,
       count(*) FILTER (customers = 1) AS matched_lines,
       count(*) FILTER (customers > 1) AS ambiguous_lines
FROM unnest(['last10', 'full', 'customers_only']) rules (phone_rule)
LEFT JOIN matches USING (phone_rule)
GROUP BY phone_rule
