SELECT seq, 'dim>>>>' AS label, change_type, source_table, sink_table, from_seq AS rule_seq, fields
FROM ruled_changes
WHERE in_force AND image IS NOT NULL
