-- The tokens of every text that is one strict JSON object, with the number of brackets around each.
-- DuckDB's own JSON functions respell numbers, and accept NaN and trailing commas.
WITH texts AS (
    SELECT payload AS text FROM change_log
    UNION SELECT payload FROM rule_log
    UNION SELECT row_json FROM source_dump
), split AS (
    SELECT
        md5_number(text) AS document,
        regexp_extract_all(text, '"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s{}\[\],:]+') AS tokens
    FROM texts
    WHERE json_valid(text)
        AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"',
            '0', 'g'), '(?i)nan|inf|,\s*[}\]]')
), placed AS (
    SELECT document, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM split
    WHERE tokens[1] = '{'
), nested AS (
    SELECT
        *,
        sum((token IN ('{', '['))::INT - (token IN ('}', ']'))::INT) OVER so_far
            - (token IN ('{', '['))::INT AS depth
    FROM placed
    WINDOW so_far AS (PARTITION BY document ORDER BY place)
)
SELECT
    *,
    count(*) FILTER (token = ',' AND depth = 1) OVER so_far AS member,
    count(*) FILTER (token = ',' AND depth = 2) OVER so_far AS inner_member
FROM nested
WINDOW so_far AS (PARTITION BY document ORDER BY place)
