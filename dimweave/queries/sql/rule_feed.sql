SELECT 'rules>>>' AS label, seq, op, before AS before_rule, after AS after_rule
FROM rule_records
WHERE status IN ('usable', 'unusable')
