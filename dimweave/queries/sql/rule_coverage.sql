WITH named AS (
    SELECT source_table, qualifiers, image, unnest(list_distinct(qualifiers || map_keys(image)))
        AS field
    FROM ruled_changes
    WHERE in_force AND kind = 'put' AND image IS NOT NULL
)
SELECT
    source_table,
    field,
    count(*) FILTER (field IN qualifiers AND image[field] IS NOT NULL) AS kept,
    count(*) FILTER (field IN qualifiers AND map_contains(image, field)
        AND image[field] IS NULL) AS nulls,
    count(*) FILTER (NOT map_contains(image, field)) AS missing,
    count(*) FILTER (field NOT IN qualifiers) AS discarded
FROM named
GROUP BY source_table, field
