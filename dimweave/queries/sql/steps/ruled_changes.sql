-- Every row change under its start-up rule and under its rule in force, with key and values.
SELECT
    *,
    coalesce(seq >= from_seq, true) AND coalesce(seq < to_seq, true) AS in_force,
    CASE WHEN kind = 'delete' OR sink_row_key IN qualifiers
        THEN nullif(image[sink_row_key], '') END AS row_key,
    CASE WHEN kind = 'put' THEN [coalesce(image[name], '') FOR name IN qualifiers] END
        AS cell_values,
    [{name: field.key, value: field.value} FOR field IN map_entries(image)
        IF kind = 'delete' OR list_contains(qualifiers, field.key)] AS fields
FROM parsed_changes
JOIN rule_spans USING (source_table)
WHERE kind IN ('put', 'delete') AND (in_force OR from_seq IS NULL)
