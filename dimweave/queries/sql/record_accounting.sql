WITH copies AS (
    SELECT seq, row_number() OVER (PARTITION BY seq) = 1 AS is_first FROM change_log
)
SELECT
    arrived_on,
    CASE WHEN is_first THEN source_table END AS source_table,
    CASE WHEN is_first THEN outcome ELSE 'repeat' END AS outcome,
    count(*) AS log_rows,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
FROM copies
JOIN judged_changes USING (seq)
GROUP BY 1, 2, 3
