WITH paired AS (
    SELECT
        *,
        lag(seq) OVER source_row AS previous_seq,
        lag(kind) OVER source_row AS previous_kind,
        lag(data) OVER source_row AS previous_data
    FROM startup_mutations
    WINDOW source_row AS (PARTITION BY source_db, source_table, row_key ORDER BY seq)
), compared AS (
    SELECT
        *,
        [name FOR name IN coalesce(map_keys(old), [])
            IF change_type = 'update' AND previous_kind = 'put'
                AND map_contains(previous_data, name)
                    AND previous_data[name] IS DISTINCT FROM old[name]] AS mismatches
    FROM paired
)
SELECT
    seq, source_db, source_table, row_key, previous_seq,
    CASE
        WHEN change_type = 'insert' AND previous_kind = 'put' THEN 'insert_of_live_row'
        WHEN change_type IN ('update', 'delete') AND previous_kind = 'delete'
            THEN 'change_of_deleted_row'
        WHEN len(mismatches) > 0 THEN 'old_mismatch'
    END AS finding,
    mismatches AS fields
FROM compared
WHERE finding IS NOT NULL
