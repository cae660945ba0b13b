-- The date in each CSV file's preamble against that of its run.
-- uses: manifest_files csv_records run_as_of_dates
SELECT
    run_id,
    file_name,
    try_cast(
        regexp_extract(replace(fields[2], '0000', '?'), '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE
    ) AS file_date,
    try_strptime(
        regexp_extract(replace(date_as_of, '0000', '?'), '^ *(\d\d?/\d\d?/\d{4}) *$', 1),
        '%m/%d/%Y'
    )::DATE AS run_date,
    CASE WHEN file_date = run_date THEN 'match'
         WHEN file_date <> run_date THEN 'mismatch'
         ELSE 'unknown'
    END AS status
FROM manifest_files
JOIN run_as_of_dates USING (run_id)
LEFT JOIN (SELECT * FROM csv_records WHERE line_no = 2) USING (item_id)
WHERE route = 'csv'
