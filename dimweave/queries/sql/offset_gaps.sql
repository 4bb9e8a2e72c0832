SELECT
    topic,
    partition_id,
    lag(msg_offset) OVER offsets + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER offsets - 1 AS missing,
    lag(sent_at) OVER offsets AS sent_before,
    sent_at AS sent_after
FROM (SELECT DISTINCT topic, partition_id, msg_offset, sent_at FROM broker_records)
WINDOW offsets AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
