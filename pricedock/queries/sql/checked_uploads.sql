-- Each upload with its type, the latest month end, and the reason why it is not loaded, if any.
-- uses: download_status download_records name_types run_as_of_dates
SELECT
    item_id,
    file_name,
    download_url,
    price_type,
    (
        SELECT arg_max(date_as_of, (triggered_at, run_id))
        FROM run_as_of_dates
        JOIN load_runs USING (run_id)
    ) AS month_end,
    CASE WHEN status <> 'ok' THEN status
         WHEN price_type IS NULL THEN 'name'
         WHEN is_whole IS NOT TRUE THEN 'malformed'
         WHEN width <> 9 THEN 'width'
         WHEN (SELECT count(date_as_of) FROM run_as_of_dates) = 0 THEN 'no_date'
    END AS reason
FROM download_status
LEFT JOIN (SELECT * FROM name_types WHERE route = 'csv') USING (file_name)
LEFT JOIN (
    SELECT
        download_url,
        count(*) >= 4 AND NOT bool_or(unclosed) AS is_whole,
        max(len(fields)) AS width
    FROM download_records
    GROUP BY download_url
) USING (download_url)
