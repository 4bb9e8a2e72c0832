SELECT
    seq, source_table, row_key, kind AS action,
    (epoch(max(source_time) OVER source_row) - epoch(source_time))::BIGINT AS seconds_behind,
    lead(seq) OVER source_row IS NULL AS still_last
FROM startup_mutations
WINDOW source_row AS (PARTITION BY source_table, row_key ORDER BY seq)
QUALIFY seconds_behind > 0
