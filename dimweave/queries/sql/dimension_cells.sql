WITH surviving AS (
    SELECT *
    FROM startup_mutations
    QUALIFY coalesce(seq > max(seq) FILTER (kind = 'delete')
        OVER (PARTITION BY sink_table, row_key), true)
), cells AS (
    SELECT
        sink_table, row_key, family, unnest(qualifiers) AS qualifier, unnest(cell_values)
            AS cell_value,
        seq, source_table
    FROM surviving
)
SELECT *
FROM cells
QUALIFY seq = max(seq) OVER (PARTITION BY sink_table, row_key, family, qualifier)
