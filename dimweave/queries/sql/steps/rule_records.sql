-- The start-up rules, with a null seq, and the non-empty records of the rule log.
WITH parsed AS (
    SELECT
        seq,
        CASE
            WHEN document IS NULL THEN 'bad_json'
            WHEN objects['source']['db'] = 'sync_config'
                AND objects['source']['table'] = 'sync_rules' THEN NULL
            ELSE 'foreign'
        END AS fault,
        CASE WHEN fault IS NULL THEN texts['op'] END AS op,
        list_transform([objects['before'], objects['after']], lambda image:
            CASE WHEN fault IS NULL AND image IS NOT NULL THEN [
                coalesce(image['source_table'], image['sourceTable']),
                coalesce(image['sink_table'], image['sinkTable']),
                coalesce(image['sink_family'], image['sinkFamily']),
                coalesce(image['sink_columns'], image['sinkColumns']),
                coalesce(image['sink_row_key'], image['sinkRowKey'])
            ] END) AS images
    FROM (SELECT DISTINCT * FROM rule_log WHERE payload != '')
    LEFT JOIN json_documents ON document = md5_number(payload)
    UNION ALL
    SELECT NULL, NULL, 'r', [NULL, [source_table, sink_table,
        sink_family, sink_columns, sink_row_key]]
    FROM startup_rules
), split AS (
    SELECT
        *,
        images[1] AS before,
        images[2] AS after,
        list_transform(
            list_transform(after[3:4], lambda text: string_split(rtrim(text, ','), ',')),
            lambda items: list_filter(items, lambda item, place: list_position(items, item) = place
                AND items != [''])
        ) AS lists
    FROM parsed
)
SELECT
    seq,
    op,
    before,
    after,
    lists[1] AS families,
    lists[2] AS qualifiers,
    coalesce(op NOT IN ('r', 'c'), true) AS ends,
    op IS DISTINCT FROM 'd' AS sets,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN (NOT ends OR (before[1] != '' AND regexp_full_match(before[2], '[A-Za-z_]\w*')))
            AND (NOT sets OR (after[1] != '' AND regexp_full_match(after[2], '[A-Za-z_]\w*')
                              AND families[1] != '' AND len(qualifiers) > 0 AND after[5] != ''))
            THEN 'usable'
        ELSE 'unusable'
    END AS status
FROM split
