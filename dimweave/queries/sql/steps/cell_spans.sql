-- Every value that the sync ever held in a cell: from its put's seq, or null if it was stored
-- before, until the next put, delete or drop.
WITH writes AS (
    SELECT sink_table, row_key, family, qualifier, cell_value, NULL AS seq
    FROM dim_cells
    SEMI JOIN dim_catalog USING (sink_table)
    UNION ALL
    SELECT sink_table, row_key, family, unnest(qualifiers), unnest(cell_values), seq
    FROM judged_changes
    WHERE outcome = 'put'
)
SELECT
    *,
    least(
        lead(seq) OVER (PARTITION BY sink_table, row_key, family,
            qualifier ORDER BY seq NULLS FIRST),
        (
            SELECT min(later.seq)
            FROM judged_changes AS later
            WHERE outcome = 'delete' AND later.sink_table = writes.sink_table
                AND later.row_key = writes.row_key
                AND coalesce(later.seq > writes.seq, true)
        ),
        (
            SELECT min(later.seq)
            FROM target_actions AS later
            WHERE action = 'drop' AND later.sink_table = writes.sink_table
                AND coalesce(later.seq > writes.seq, true)
        )
    ) AS until_seq
FROM writes
