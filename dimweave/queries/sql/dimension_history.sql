SELECT
    source_table,
    row_key,
    count(*) FILTER (kind = 'put') OVER source_row AS version,
    cell_values,
    seq AS from_seq,
    lead(seq) OVER source_row AS to_seq,
    arrived_at AS valid_from,
    lead(arrived_at) OVER source_row AS valid_to,
    lead(kind) OVER source_row AS ended_by
FROM startup_mutations
WHERE cell_values IS DISTINCT FROM old_values
WINDOW source_row AS (PARTITION BY source_table, row_key ORDER BY seq)
QUALIFY kind = 'put'
