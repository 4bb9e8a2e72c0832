SELECT msg_key, count(DISTINCT seq) AS records, (sum(count(DISTINCT seq))
    OVER ())::BIGINT AS total_records
FROM change_log
WHERE msg_key IS NOT NULL
GROUP BY msg_key
QUALIFY records * 500 >= total_records
