SELECT seq, outcome AS reject_reason, source_table, sink_table, payload
FROM judged_changes
WHERE outcome IN ('bad_json', 'missing_row', 'missing_key', 'sink_missing')
