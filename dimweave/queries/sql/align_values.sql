SELECT seq, source_table, qualifiers, cell_values
FROM ruled_changes
WHERE from_seq IS NULL AND image IS NOT NULL AND kind = 'put'
