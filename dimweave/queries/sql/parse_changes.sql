SELECT
    seq, kind = 'bad_json' AS bad_json, source_db, source_table, change_type, source_time,
    [{name: field.key, value: field.value} FOR field IN map_entries(data)] AS data_fields,
    [{name: field.key, value: field.value} FOR field IN map_entries(old)] AS old_fields
FROM parsed_changes
WHERE kind != 'empty'
