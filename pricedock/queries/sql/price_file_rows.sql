-- The raw rows of all landed price files. The header has place 0.
-- uses: sheet_rows csv_records
SELECT 'workbook' AS route, item_id, row_no AS place, cells
FROM sheet_rows
WHERE sheet_name = 'sheetname' AND cell_form = 'values'
UNION ALL
SELECT 'csv', item_id, line_no - 4, fields FROM csv_records
