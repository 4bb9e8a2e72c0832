SELECT
    seq, field, source_table, row_key, old[field] AS old_value, data[field] AS new_value,
    list_contains(qualifiers, field) AS listed, source_time
FROM (SELECT *, unnest(map_keys(old)) AS field FROM startup_mutations WHERE change_type = 'update')
WHERE map_contains(data, field) AND old_value IS DISTINCT FROM new_value
