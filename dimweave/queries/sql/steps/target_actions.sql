-- The drops and creations that the usable rules call for.
SELECT seq, 1 AS step, 'drop' AS action, before[2] AS sink_table, NULL::VARCHAR[] AS families
FROM rule_records
WHERE status = 'usable' AND ends
UNION ALL
SELECT seq, 1 + ends::INT, 'create', after[2], families
FROM rule_records
WHERE status = 'usable' AND sets
