SELECT strftime(created_at, '%Y-%m') AS month, source,
       string_split(error_message, ':')[1] AS error_kind,
       count(*) AS letter_count, count(DISTINCT raw_data) AS distinct_rows,
       min(created_at) AS first_at, max(created_at) AS last_at, min(id) AS example_id
FROM dead_letter
GROUP BY ALL
