-- The price table after all runs but those that loaded a CSV file from another month.
-- uses: loaded_files loaded_rows preamble_date_check
WITH remaining AS (
    SELECT price_type, max(turn) AS turn
    FROM loaded_files
    ANTI JOIN (
        SELECT run_id FROM loaded_files WHERE route = 'csv'
        INTERSECT
        SELECT run_id FROM preamble_date_check WHERE status = 'mismatch'
    ) USING (run_id)
    GROUP BY ALL
)
SELECT * FROM stored_prices ANTI JOIN remaining USING (price_type)
UNION ALL
SELECT * EXCLUDE (turn, run_id, file_name, route)
FROM loaded_rows SEMI JOIN remaining USING (price_type, turn)
