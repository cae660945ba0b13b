-- The price table after the CSV files of all runs.
-- uses: last_files_by_route csv_price_rows
WITH files AS (SELECT * FROM last_files_by_route WHERE route = 'csv')
SELECT * FROM stored_prices ANTI JOIN files USING (price_type)
UNION ALL
SELECT csv_price_rows.* EXCLUDE (item_id), price_type, date_as_of
FROM files
JOIN csv_price_rows USING (item_id)
