SELECT
    seq, source_table, row_key,
    CASE WHEN kind = 'delete' THEN kind
        WHEN old_values IS NULL THEN 'insert' ELSE 'update' END AS effect,
    list_filter(qualifiers, lambda name, place:
        cell_values[place] IS DISTINCT FROM old_values[place]) AS changed,
    cell_values
FROM startup_mutations
WHERE cell_values IS DISTINCT FROM old_values
