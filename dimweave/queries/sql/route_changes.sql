SELECT seq, source_db, change_type, source_table, sink_table, sink_row_key, fields
FROM ruled_changes
WHERE from_seq IS NULL AND image IS NOT NULL
