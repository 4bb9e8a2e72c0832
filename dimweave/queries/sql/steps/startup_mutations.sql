-- The mutations under the start-up rules, each with the values that its row had before.
SELECT *, lag(cell_values) OVER (PARTITION BY source_table, row_key ORDER BY seq) AS old_values
FROM ruled_changes
WHERE from_seq IS NULL AND row_key IS NOT NULL
