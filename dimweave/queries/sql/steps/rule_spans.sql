-- Every rule that was set, until the next event that ends or sets its table's rule.
SELECT
    after[1] AS source_table,
    after[2] AS sink_table,
    after[3] AS sink_family,
    after[4] AS sink_columns,
    after[5] AS sink_row_key,
    families[1] AS family,
    qualifiers,
    op,
    seq AS from_seq,
    (
        SELECT min(later.seq)
        FROM rule_records AS later
        WHERE later.status = 'usable'
            AND (later.seq > own.seq OR own.seq IS NULL)
            AND ((later.ends AND later.before[1] = own.after[1])
                OR (later.sets AND later.after[1] = own.after[1]))
    ) AS to_seq
FROM rule_records AS own
WHERE status = 'usable' AND sets
