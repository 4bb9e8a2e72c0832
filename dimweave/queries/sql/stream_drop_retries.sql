SELECT min(seq) AS seq, arg_min(arrived_at, seq) AS arrived_at, msg_key, payload
FROM change_log
WHERE payload != ''
GROUP BY msg_key, payload
