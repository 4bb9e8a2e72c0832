WITH docs AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT doc_id, place, word = lag(word) OVER in_order AS echoes,
        CASE WHEN lead(word, 7) OVER in_order IS NOT NULL THEN string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
        END AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + 8))))) AS n_repeat_words
    FROM (SELECT * FROM placed WHERE phrase IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(regexp_extract_all(text, '[\p{L}\p{M}]')) AS n_letters,
        len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals, coalesce(n_echoes, 0) AS n_echoes
    FROM docs LEFT JOIN repeats USING (doc_id)
    LEFT JOIN (SELECT doc_id, count_if(echoes) AS n_echoes FROM placed GROUP BY doc_id) USING (doc_id)
), judged AS (
    SELECT *, n_words < 20 AS too_short, 100 * n_repeat_words > 30 * n_words AS repeated_windows,
        100 * n_symbols > 10 * n_words AS symbols, 100 * n_dup_lines > 30 * n_lines AS duplicate_lines,
        word_chars < 3 * n_words AS short_words, word_chars > 12 * n_words AS long_words,
        100 * n_letters < 60 * word_chars AS few_letters,
        100 * n_capitals > 50 * n_letters AS shouting, 100 * n_echoes > 30 * n_words AS stutter
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    too_short OR repeated_windows AS base_failed,
    NOT (base_failed OR symbols OR long_words OR few_letters OR shouting OR stutter) AS kept,
    (too_short::INT + 2 * repeated_windows::INT + 4 * symbols::INT + 8 * duplicate_lines::INT
     + 16 * short_words::INT + 32 * long_words::INT + 64 * few_letters::INT + 128 * shouting::INT
     + 256 * stutter::INT)::BIGINT AS failed,
    2 AS policy_version,
    concat_ws(',', if(too_short, 'too_short', NULL), if(repeated_windows, 'repeated_windows', NULL),
        if(symbols, 'symbols', NULL), if(long_words, 'long_words', NULL),
        if(few_letters, 'few_letters', NULL), if(shouting, 'shouting', NULL),
        if(stutter, 'stutter', NULL)) AS reasons
FROM judged
