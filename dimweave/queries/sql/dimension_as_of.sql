WITH moment AS (
    SELECT max(seq) FROM change_log WHERE arrived_at < TIMESTAMPTZ '2025-03-23 00:00:00+00'
)
SELECT sink_table, row_key, family, qualifier, cell_value, seq
FROM cell_spans
WHERE (seq IS NULL OR seq <= (FROM moment)) AND coalesce(until_seq > (FROM moment), true)
