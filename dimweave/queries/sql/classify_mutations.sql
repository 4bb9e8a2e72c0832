SELECT
    seq, sink_table, row_key, kind AS action,
    CASE WHEN kind = 'put' THEN family END AS family,
    CASE WHEN kind = 'put' THEN qualifiers END AS qualifiers,
    cell_values
FROM ruled_changes
WHERE in_force AND row_key IS NOT NULL
