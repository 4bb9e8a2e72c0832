SELECT
    seq,
    source_table,
    [field.name FOR field IN fields] AS kept,
    [name FOR name IN map_keys(image) IF kind = 'put'
        AND NOT list_contains(qualifiers, name)] AS discarded
FROM ruled_changes
WHERE from_seq IS NULL AND image IS NOT NULL
