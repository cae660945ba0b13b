-- The price table after the workbooks of all runs.
-- uses: last_files_by_route workbook_price_rows
WITH files AS (SELECT * FROM last_files_by_route WHERE route = 'workbook')
SELECT * FROM stored_prices ANTI JOIN files USING (price_type)
UNION ALL
SELECT workbook_price_rows.* EXCLUDE (item_id), price_type, date_as_of
FROM files
JOIN workbook_price_rows USING (item_id)
