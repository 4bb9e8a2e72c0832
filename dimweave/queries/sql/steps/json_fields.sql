-- The fields of each document, and under their parent's number those of its object fields.
WITH members AS (
    SELECT document, NULL AS parent, member, list(token ORDER BY place) AS tokens
    FROM json_tokens
    WHERE depth > 1 OR (depth = 1 AND token != ',')
    GROUP BY document, member
), inner_members AS (
    SELECT document, member AS parent, inner_member, list(token ORDER BY place) AS tokens
    FROM json_tokens
    SEMI JOIN (SELECT * FROM members WHERE tokens[3] = '{') USING (document, member)
    WHERE depth > 2 OR (depth = 2 AND token != ',')
    GROUP BY document, member, inner_member
)
SELECT
    document,
    parent,
    member,
    json_extract_string(tokens[1], '$') AS name,
    array_to_string(tokens[3:], '') AS written,
    CASE WHEN written LIKE '"%'
        THEN json_extract_string(written, '$') ELSE nullif(written, 'null') END AS text
FROM (SELECT * FROM members UNION ALL SELECT * FROM inner_members)
QUALIFY member = max(member) OVER (PARTITION BY document, parent, name)
