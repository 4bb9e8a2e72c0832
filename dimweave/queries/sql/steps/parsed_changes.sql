-- Every record of the change log, once.
WITH sound AS (
    SELECT *
    FROM json_documents
    WHERE (texts['data'] IS NULL) = (objects['data'] IS NULL)
        AND (texts['old'] IS NULL) = (objects['old'] IS NULL)
)
SELECT
    seq,
    arrived_at,
    timezone('UTC', arrived_at)::DATE AS arrived_on,
    payload,
    texts['database'] AS source_db,
    texts['table'] AS source_table,
    texts['type'] AS change_type,
    CASE WHEN regexp_full_match(texts['ts'], '[0-9]{10}')
        THEN to_timestamp(texts['ts']::BIGINT) END AS source_time,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN document IS NULL THEN 'bad_json'
        WHEN change_type IN ('bootstrap-start', 'bootstrap-complete') THEN 'marker'
        WHEN change_type = 'delete' THEN 'delete'
        ELSE 'put'
    END AS kind,
    objects['data'] AS data,
    objects['old'] AS old,
    coalesce(CASE WHEN kind = 'delete' THEN old END, data) AS image
FROM (SELECT DISTINCT * FROM change_log)
LEFT JOIN sound ON document = md5_number(payload)
