SELECT seq, arrived_at, msg_key, payload, count(*) OVER same_key - 1 AS superseded
FROM (SELECT DISTINCT * FROM change_log)
WINDOW same_key AS (PARTITION BY msg_key, CASE WHEN msg_key IS NULL THEN seq END)
QUALIFY seq = max(seq) OVER same_key AND payload IS NOT NULL
