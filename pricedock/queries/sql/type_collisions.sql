-- The types that several files of a run give.
-- uses: file_price_types
SELECT
    run_id,
    price_type,
    count(*) FILTER (route = 'workbook') AS n_workbooks,
    count(*) FILTER (route = 'csv') AS n_csv,
    list(file_name ORDER BY file_name) AS file_names,
    if(count(DISTINCT route) = 2, 'csv_overwrites', 'combined') AS effect
FROM file_price_types
WHERE price_type IS NOT NULL
GROUP BY run_id, price_type
HAVING count(*) > 1
