WITH dimension AS (
    SELECT sink_table, row_key, map_from_entries(list((qualifier, cell_value))) AS info
    FROM dim_cells
    WHERE family = 'info'
    GROUP BY sink_table, row_key
)
SELECT
    seq,
    image['id'] AS agreement_id,
    image['amount'] AS amount,
    partner.info['name'] AS partner_name,
    sector.info['name'] AS sector_name,
    asset.info['model'] AS asset_model,
    employee.info['name'] AS employee_name
FROM parsed_changes
LEFT JOIN dimension AS partner
    ON partner.sink_table = 'dim_partner' AND partner.row_key = image['partner_id']
LEFT JOIN dimension AS sector
    ON sector.sink_table = 'dim_sector' AND sector.row_key = partner.info['sector_id']
LEFT JOIN dimension AS asset ON asset.sink_table = 'dim_asset' AND asset.row_key = image['asset_id']
LEFT JOIN dimension AS employee
    ON employee.sink_table = 'dim_employee' AND employee.row_key = image['employee_id']
WHERE source_table = 'agreement' AND kind = 'put' AND image IS NOT NULL
