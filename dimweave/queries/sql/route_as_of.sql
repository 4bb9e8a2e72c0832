SELECT record.seq, record.source_table, sink_table, from_seq AS rule_seq
FROM parsed_changes AS record
LEFT JOIN ruled_changes AS ruled ON ruled.seq = record.seq AND in_force
WHERE record.kind IN ('put', 'delete')
