SELECT
    cell.sink_table, row_key, cell.family, qualifier, cell_value, written_at,
    CASE bool_or(rule.family = cell.family) WHEN true THEN 'unlisted'
        WHEN false THEN 'no_family' ELSE 'no_rule' END AS reason
FROM dim_cells AS cell
LEFT JOIN rule_spans AS rule ON rule.sink_table = cell.sink_table AND from_seq IS NULL
GROUP BY cell.sink_table, row_key, cell.family, qualifier, cell_value, written_at
HAVING count(*) FILTER (rule.family = cell.family AND qualifier IN qualifiers) = 0
