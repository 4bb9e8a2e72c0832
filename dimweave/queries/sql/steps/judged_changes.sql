-- Every record with what the sync makes of it. A rule in force has created its target, so the
-- target is missing only if its last action was a drop.
SELECT
    record.*,
    ruled.sink_table,
    family,
    qualifiers,
    row_key,
    cell_values,
    CASE
        WHEN record.kind NOT IN ('put', 'delete') THEN record.kind
        WHEN ruled.sink_table IS NULL THEN 'no_rule'
        WHEN record.image IS NULL THEN 'missing_row'
        WHEN row_key IS NULL THEN 'missing_key'
        WHEN 'drop' = (
            SELECT arg_max(action, (done.seq, step))
            FROM target_actions AS done
            WHERE done.sink_table = ruled.sink_table AND done.seq <= record.seq
        ) THEN 'sink_missing'
        ELSE record.kind
    END AS outcome
FROM parsed_changes AS record
LEFT JOIN ruled_changes AS ruled ON ruled.seq = record.seq AND in_force
