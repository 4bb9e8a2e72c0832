WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT row_number() OVER (ORDER BY item_id, text) AS item, item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_windows AS (
    SELECT item, item_id, width, unnest(range(len(words) - width + 1)) AS item_start,
        unnest([array_to_string(words[s + 1 : s + width], ' ')
                FOR s IN range(len(words) - width + 1)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM items WHERE len(words) > 0)
), doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[s + 1 : s + width], ' ')
                FOR s IN range(len(words) - width + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    -- Windows that follow each other in both texts are one match, and have the same run number.
    SELECT *, start - row_number() OVER (
        PARTITION BY doc_id, item, start - item_start ORDER BY start) AS run
    FROM doc_windows JOIN item_windows USING (phrase)
), matches AS (
    SELECT doc_id, item_id, range(min(start), max(start + width)) AS places
    FROM hits GROUP BY doc_id, item, item_id, start - item_start, run
), per_doc AS (
    SELECT doc_id, len(list_distinct(flatten(list(places)))) AS n_hit,
        list_sort(list_distinct(list(item_id))) AS item_ids, max(len(places)) AS longest
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM docs LEFT JOIN per_doc USING (doc_id)
