SELECT
    seq, status, op,
    shown[1] AS source_table,
    shown[2] AS sink_table,
    shown[3] AS sink_family,
    shown[4] AS sink_columns,
    shown[5] AS sink_row_key
FROM (SELECT *, CASE WHEN sets THEN after ELSE before END AS shown FROM rule_records)
WHERE seq IS NOT NULL
