SELECT seq, source_table, sink_table
FROM ruled_changes
WHERE in_force AND from_seq IS NULL
