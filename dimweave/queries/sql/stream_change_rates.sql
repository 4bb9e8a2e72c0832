SELECT
    source_table,
    to_timestamp(epoch(source_time)::BIGINT // 3600 * 3600) AS hour_start,
    count(*) FILTER (kind = 'put') AS puts,
    count(*) FILTER (kind = 'delete') AS deletes,
    count(*) FILTER (arrived_at > source_time + INTERVAL 600 SECONDS) AS late,
    max(arrived_at) AS last_arrival
FROM parsed_changes
WHERE kind IN ('put', 'delete') AND source_table IS NOT NULL AND source_time IS NOT NULL
GROUP BY ALL
