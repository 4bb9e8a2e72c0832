SELECT
    after[1] AS source_table,
    after[2] AS sink_table,
    families,
    qualifiers AS listed_columns,
    after[5] AS sink_row_key,
    status = 'usable' AS usable,
    coalesce(list_contains(qualifiers, after[5]), false) AS key_listed,
    coalesce(after[2] IN (SELECT sink_table FROM dim_catalog), false) AS target_exists,
    count(*) FILTER (status = 'usable')
        OVER (PARTITION BY after[2]) > (status = 'usable')::INT AS shares_target
FROM rule_records
WHERE seq IS NULL
