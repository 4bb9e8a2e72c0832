SELECT
    seq, source_table, kind,
    [{name: field.key, value: field.value} FOR field IN map_entries(image)] AS fields
FROM parsed_changes
WHERE kind IN ('put', 'delete')
