WITH earlier AS (
    SELECT max(seq) FROM change_log WHERE arrived_at < TIMESTAMPTZ '2025-03-17 00:00:00+00'
), later AS (
    SELECT max(seq) FROM change_log WHERE arrived_at < TIMESTAMPTZ '2025-03-24 00:00:00+00'
), compared AS (
    SELECT
        sink_table, row_key, family, qualifier,
        max(cell_value) FILTER (
            (seq IS NULL OR seq <= (FROM earlier))
                AND coalesce(until_seq > (FROM earlier), true)) AS old_value,
        max(cell_value) FILTER (
            (seq IS NULL OR seq <= (FROM later))
                AND coalesce(until_seq > (FROM later), true)) AS new_value
    FROM cell_spans
    GROUP BY sink_table, row_key, family, qualifier
)
SELECT
    sink_table, row_key, family, qualifier,
    CASE WHEN old_value IS NULL THEN 'insert'
        WHEN new_value IS NULL THEN 'delete' ELSE 'update' END AS change,
    old_value,
    new_value
FROM compared
WHERE old_value IS DISTINCT FROM new_value
