-- The price table after all runs.
-- uses: loaded_files loaded_rows
SELECT * FROM stored_prices ANTI JOIN loaded_files USING (price_type)
UNION ALL
SELECT * EXCLUDE (turn, run_id, file_name, route)
FROM loaded_rows
SEMI JOIN (
    SELECT price_type, max(turn) AS turn FROM loaded_files GROUP BY ALL
) USING (price_type, turn)
