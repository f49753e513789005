-- Phones that differ in at most one position agree on their front or on their back.
SELECT *, unnest([mobile_number[:7], '-' || mobile_number[8:]]) AS half FROM stored_customers
