SELECT seq, step, action, sink_table, families
FROM target_actions
WHERE seq IS NOT NULL
