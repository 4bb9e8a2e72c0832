-- Each document's texts by name, and for its object fields their own texts by name.
WITH objects AS (
    SELECT document, parent AS member, map_from_entries(list((name, text) ORDER BY name)) AS fields
    FROM json_fields
    WHERE parent IS NOT NULL
    GROUP BY document, parent
), filled AS (
    SELECT
        document,
        map_from_entries(list((name, text))) AS texts,
        map_from_entries(list((name, coalesce(fields, MAP {})))
            FILTER (written LIKE '{%')) AS objects
    FROM json_fields
    LEFT JOIN objects USING (document, member)
    WHERE parent IS NULL
    GROUP BY document
)
SELECT document, coalesce(texts, MAP {}) AS texts, objects
FROM (SELECT DISTINCT document FROM json_tokens)
LEFT JOIN filled USING (document)
