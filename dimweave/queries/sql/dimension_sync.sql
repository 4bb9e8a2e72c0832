SELECT sink_table, row_key, family, qualifier, cell_value, seq
FROM cell_spans
WHERE until_seq IS NULL
