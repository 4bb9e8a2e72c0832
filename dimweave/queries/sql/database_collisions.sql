WITH placed AS (
    SELECT *, lag(source_db) OVER (PARTITION BY source_table, row_key ORDER BY seq) AS previous_db
    FROM startup_mutations
    WHERE source_db IS NOT NULL
)
SELECT
    source_table,
    row_key,
    list_sort(list(DISTINCT source_db)) AS source_dbs,
    count(*) AS mutations,
    count(*) FILTER (source_db != previous_db) AS switches,
    arg_max(source_db, seq) AS last_db,
    max(seq) AS last_seq
FROM placed
GROUP BY source_table, row_key
HAVING count(DISTINCT source_db) > 1
