SELECT seq, source_db, source_table, change_type, kind
FROM parsed_changes
WHERE kind IN ('put', 'delete')
