SELECT
    source_table, row_key, sink_table, qualifiers, cell_values, seq,
    count(*) OVER source_row AS mutations
FROM startup_mutations
WINDOW source_row AS (PARTITION BY source_table, row_key)
QUALIFY seq = max(seq) OVER source_row AND kind = 'put'
