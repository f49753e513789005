WITH RECURSIVE walks AS (
    SELECT old_id, new_id AS reached, [old_id] AS visited FROM successors
    UNION ALL
    SELECT w.old_id, s.new_id, list_append(visited, reached)
    FROM walks w JOIN successors s ON s.old_id = w.reached
    WHERE NOT list_contains(visited, reached)
), ends AS (
    SELECT old_id, reached AS final_id, len(visited) AS hops FROM walks
    WHERE reached NOT IN (SELECT old_id FROM successors)
)
SELECT old_id, final_id, hops, final_id IS NULL AS is_cyclic
FROM successors LEFT JOIN ends USING (old_id)
