WITH links (sink_table, qualifier, referenced_table) AS (
    VALUES
        ('dim_partner', 'sector_id', 'dim_sector'),
        ('dim_partner', 'manager_id', 'dim_employee'),
        ('dim_employee', 'department_id', 'dim_department'),
        ('dim_asset', 'partner_id', 'dim_partner'),
        ('dim_contact', 'partner_id', 'dim_partner')
)
SELECT
    sink_table, qualifier, cell_value AS missing_key, referenced_table,
    count(*) AS referring_rows,
    min(row_key) AS first_row_key
FROM dim_cells AS own
JOIN links USING (sink_table, qualifier)
WHERE family = 'info' AND cell_value != '' AND NOT EXISTS (
    SELECT * FROM dim_cells AS other WHERE other.sink_table = referenced_table
        AND other.row_key = own.cell_value)
GROUP BY ALL
