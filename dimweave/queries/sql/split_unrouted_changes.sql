SELECT seq, source_table, source_db, change_type, arrived_on, payload
FROM judged_changes
WHERE outcome = 'no_rule'
