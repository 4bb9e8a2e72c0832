WITH first_read AS (
    SELECT DISTINCT * FROM source_dump QUALIFY seq = min(seq) OVER (PARTITION BY source_table)
), dumped AS (
    SELECT source_table, texts, count(*) OVER (PARTITION BY source_table) AS total_rows
    FROM first_read
    JOIN json_documents ON document = md5_number(row_json)
), counted AS (
    SELECT
        source_table,
        field,
        total_rows,
        total_rows - count(nullif(texts[field], '')) AS keyless_rows,
        count(DISTINCT nullif(texts[field], '')) AS distinct_keys
    FROM (SELECT *, unnest(map_keys(texts)) AS field FROM dumped)
    GROUP BY source_table, field, total_rows
)
SELECT
    *,
    total_rows - keyless_rows - distinct_keys AS overwritten_rows,
    (rank() OVER (PARTITION BY source_table ORDER BY distinct_keys DESC))::INT AS key_rank
FROM counted
