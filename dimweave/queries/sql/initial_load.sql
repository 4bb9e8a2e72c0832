WITH cells AS (
    SELECT *, texts[sink_row_key] AS row_key, unnest(qualifiers) AS qualifier
    FROM source_dump
    JOIN json_documents ON document = md5_number(row_json)
    JOIN rule_spans USING (source_table)
    WHERE from_seq IS NULL AND sink_row_key IN qualifiers AND texts[sink_row_key] != ''
)
SELECT sink_table, row_key, family, qualifier, coalesce(texts[qualifier],
    '') AS cell_value, source_table, seq
FROM cells
QUALIFY 1 = row_number() OVER (
    PARTITION BY sink_table, row_key, family, qualifier
    ORDER BY seq DESC, source_table DESC, source_db DESC, row_json DESC)
