-- The clean rows of the files that load, with their stage's turn.
-- uses: loaded_files clean_price_rows
SELECT
    turn,
    run_id,
    file_name,
    route,
    clean_price_rows.* EXCLUDE (route, item_id),
    price_type,
    date_as_of
FROM loaded_files
JOIN clean_price_rows USING (route, item_id)
