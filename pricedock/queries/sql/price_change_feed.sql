-- The rows whose number each load of a type changed.
-- uses: loaded_files loaded_rows
WITH loads AS (
    SELECT *, lag(turn, 1, 0) OVER (PARTITION BY price_type ORDER BY turn) AS turn_before
    FROM (SELECT DISTINCT price_type, turn, run_id, route FROM loaded_files)
), contents AS (
    SELECT 0 AS turn, * FROM stored_prices
    UNION ALL
    SELECT * EXCLUDE (run_id, file_name, route) FROM loaded_rows
), balances AS (
    SELECT run_id, route, contents.* EXCLUDE (turn), sum(if(contents.turn = loads.turn, 1, -1)) AS n
    FROM loads
    JOIN contents ON contents.price_type = loads.price_type
        AND contents.turn IN (loads.turn, turn_before)
    GROUP BY ALL
)
SELECT
    run_id,
    route,
    if(n > 0, 'insert', 'delete') AS change_type,
    abs(n)::BIGINT AS n_rows,
    * EXCLUDE (run_id, route, n)
FROM balances
WHERE n <> 0
