-- The store paths that each run needs.
-- uses: manifest_files first_lookup_files sheet_catalog
SELECT
    run_id,
    file_name,
    'items/' || item_id
        || if(route = 'csv', '', '/workbook/worksheets/sheetname/usedRange') AS request_path
FROM manifest_files
WHERE route <> 'lookup'
UNION
SELECT run_id, file_name, 'items/' || item_id || '/workbook/worksheets/' FROM first_lookup_files
UNION
SELECT run_id, file_name, 'items/' || item_id || '/workbook/worksheets/' || sheet_name || '/usedRange/'
FROM first_lookup_files
JOIN sheet_catalog USING (item_id)
WHERE sheet_name IS NOT NULL
