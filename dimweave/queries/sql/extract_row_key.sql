SELECT seq, source_table, sink_row_key, row_key
FROM ruled_changes
WHERE from_seq IS NULL AND image IS NOT NULL
