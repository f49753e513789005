-- Each delivered order at its latest values, with its phone's owner.
SELECT * FROM headers LEFT JOIN owners USING (mobile_number)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC) = 1
