-- The marks that differ between a run's workbooks and CSV files of one type.
-- uses: stamped_price_rows
WITH contested AS (
    SELECT
        *,
        try_cast(
            regexp_extract(ag_mark, '^ *(-?[0-9]{1,12}(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(18, 6)
        ) AS mark
    FROM stamped_price_rows
    QUALIFY count(DISTINCT route) OVER (PARTITION BY run_id, price_type) = 2
), listed AS (
    SELECT run_id, price_type, geneva_sycode, route, list_sort(list_distinct(list(mark))) AS marks
    FROM contested
    WHERE geneva_sycode <> ''
    GROUP BY ALL
)
SELECT
    run_id,
    price_type,
    geneva_sycode,
    workbook.marks AS workbook_marks,
    csv.marks AS csv_marks,
    CASE WHEN csv.marks IS NULL THEN 'workbook_only'
         WHEN workbook.marks IS NULL THEN 'csv_only'
         ELSE 'marks_differ'
    END AS finding
FROM (SELECT * FROM listed WHERE route = 'workbook') workbook
FULL JOIN (SELECT * FROM listed WHERE route = 'csv') csv USING (run_id, price_type, geneva_sycode)
WHERE workbook.marks IS DISTINCT FROM csv.marks
