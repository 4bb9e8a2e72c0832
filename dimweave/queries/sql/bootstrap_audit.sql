WITH markers AS (
    SELECT
        seq, source_db, source_table, change_type,
        lead(seq) OVER source AS end_seq,
        lead(change_type) OVER source AS end_type
    FROM parsed_changes
    WHERE kind = 'marker'
    WINDOW source AS (PARTITION BY source_db, source_table ORDER BY seq)
)
SELECT
    markers.seq AS start_seq,
    markers.source_db,
    markers.source_table,
    end_seq,
    CASE end_type WHEN 'bootstrap-complete' THEN 'complete'
        WHEN 'bootstrap-start' THEN 'restarted' ELSE 'open' END AS status,
    count(inside.seq) FILTER (inside.change_type = 'bootstrap-insert') AS loaded,
    count(inside.seq) FILTER (inside.change_type IS DISTINCT FROM 'bootstrap-insert')
        AS live_changes
FROM markers
LEFT JOIN parsed_changes AS inside
    ON inside.source_db IS NOT DISTINCT FROM markers.source_db
    AND inside.source_table IS NOT DISTINCT FROM markers.source_table
    AND inside.seq > markers.seq AND coalesce(inside.seq < end_seq, true)
WHERE markers.change_type = 'bootstrap-start'
GROUP BY ALL
