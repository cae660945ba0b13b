-- Loads with the same rows as the type's load before.
-- uses: type_loads
SELECT
    price_type,
    run_id,
    route,
    lag(run_id) OVER in_turn AS previous_run_id,
    n_rows,
    date_as_of <> lag(date_as_of) OVER in_turn AS date_changed
FROM type_loads
WINDOW in_turn AS (PARTITION BY price_type ORDER BY turn)
QUALIFY previous_run_id IS NOT NULL AND content IS NOT DISTINCT FROM lag(content) OVER in_turn
