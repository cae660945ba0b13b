-- The chosen sheets of each run, in the form that is loaded.
-- uses: lookup_sheet_choice sheet_grids
SELECT chosen.*, landed.item_id IS NOT NULL AS has_landed, grid
FROM lookup_sheet_choice chosen
LEFT JOIN sheet_grids landed
    ON landed.item_id = chosen.item_id
    AND landed.sheet_name = chosen.sheet_name
    AND cell_form = if(lookup_table = 'pricing_days', 'text', 'values')
