-- Each security of each type as the last stage that brought it left it.
-- uses: loaded_rows
SELECT * FROM stored_prices ANTI JOIN loaded_rows USING (price_type, geneva_sycode)
UNION ALL
SELECT * EXCLUDE (turn, run_id, file_name, route)
FROM loaded_rows
QUALIFY turn = max(turn) OVER (PARTITION BY price_type, geneva_sycode)
