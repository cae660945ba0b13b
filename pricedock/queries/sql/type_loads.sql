-- Each load of each type, with its files and its rows in sorted order.
-- uses: loaded_files loaded_rows
SELECT loads.*, coalesce(len(content), 0) AS n_rows, content
FROM (
    SELECT price_type, turn, run_id, route, date_as_of, list(file_name ORDER BY file_name) AS file_names
    FROM loaded_files
    GROUP BY ALL
) loads
LEFT JOIN (
    SELECT
        price_type,
        turn,
        list_sort(list(
            [geneva_sycode, cusip, isin, idc, pd, avg_broker_px, ag_mark, review_action, reason]
        )) AS content
    FROM loaded_rows
    GROUP BY price_type, turn
) USING (price_type, turn)
