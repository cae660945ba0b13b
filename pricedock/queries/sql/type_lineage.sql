-- The last load of each type.
-- uses: type_loads
SELECT price_type, count(*) OVER of_type AS n_loads, run_id, route, file_names, date_as_of, n_rows
FROM type_loads
WINDOW of_type AS (PARTITION BY price_type)
QUALIFY turn = max(turn) OVER of_type
