SELECT
    source_table, sink_table, sink_family, sink_columns, sink_row_key,
    from_seq AS rule_seq,
    CASE WHEN from_seq IS NOT NULL THEN op END AS op
FROM rule_spans
WHERE to_seq IS NULL
