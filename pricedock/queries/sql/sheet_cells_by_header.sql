-- Each filled cell under the name from its sheet's first row.
-- uses: sheet_cells
SELECT item_id, sheet_name, row_no, col_no, column_name, cell
FROM sheet_cells
LEFT JOIN (
    SELECT item_id, sheet_name, cell_form, col_no, replace(cell, ' ', '') AS column_name
    FROM sheet_cells
    WHERE row_no = 0
) USING (item_id, sheet_name, cell_form, col_no)
WHERE cell_form = 'values' AND row_no > 0 AND cell <> ''
