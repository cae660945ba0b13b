-- The forms of sheets that cannot be read.
-- uses: sheet_grids
SELECT item_id, sheet_name, cell_form FROM sheet_grids WHERE grid IS NULL
