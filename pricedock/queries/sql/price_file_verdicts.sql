-- The fault, if any, of every landed price file.
-- uses: price_file_rows unreadable_sheets
SELECT
    route,
    item_id,
    CASE WHEN NOT bool_or(place = 0) OR bool_or(cells IS NULL) THEN 'malformed'
         WHEN max(len(cells)) <> 9 THEN 'width'
    END AS fault
FROM price_file_rows
GROUP BY route, item_id
UNION ALL
SELECT 'workbook', item_id, 'malformed'
FROM unreadable_sheets
WHERE sheet_name = 'sheetname' AND cell_form = 'values'
