-- Every row of every readable form of a sheet.
-- uses: sheet_grids
SELECT item_id, sheet_name, cell_form, unnest(range(len(grid)))::INT AS row_no, unnest(grid) AS cells
FROM sheet_grids
