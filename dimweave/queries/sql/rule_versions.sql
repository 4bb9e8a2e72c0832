SELECT
    span.source_table,
    (row_number() OVER (PARTITION BY span.source_table ORDER BY span.from_seq NULLS FIRST))::INT
        AS version,
    span.from_seq,
    span.to_seq,
    span.sink_table,
    span.sink_columns,
    count(*) FILTER (kind = 'put') AS puts,
    count(*) FILTER (kind = 'delete') AS deletes
FROM rule_spans AS span
LEFT JOIN ruled_changes AS ruled
    ON in_force AND ruled.source_table = span.source_table
        AND ruled.from_seq IS NOT DISTINCT FROM span.from_seq
GROUP BY span.source_table, span.from_seq, span.to_seq, span.sink_table, span.sink_columns
