SELECT source_table, row_key, cell_values, coalesce(source_time, arrived_at) AS effective_at, seq
FROM startup_mutations
QUALIFY row_number() OVER (PARTITION BY source_table,
    row_key ORDER BY effective_at DESC, seq DESC) = 1
    AND kind = 'put'
