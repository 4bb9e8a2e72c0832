WITH counted AS (
    SELECT
        *,
        count(DISTINCT row_key) OVER (PARTITION BY sink_table) AS table_rows,
        count(nullif(cell_value, ''))
            OVER (PARTITION BY sink_table, family, qualifier, cell_value) AS alike
    FROM dim_cells
)
SELECT
    sink_table, family, qualifier, table_rows,
    count(*) AS cells,
    count(*) FILTER (cell_value = '') AS empty_cells,
    count(DISTINCT nullif(cell_value, '')) AS distinct_values,
    max(length(cell_value))::INT AS max_length,
    first(nullif(cell_value, '') ORDER BY alike DESC, cell_value) AS top_value,
    max(alike) AS top_count
FROM counted
GROUP BY sink_table, family, qualifier, table_rows
