-- Null, empty and distinct cells per type and column.
SELECT
    price_type,
    column_name,
    count(*) AS n_rows,
    count(*) - count(cell) AS n_null,
    count(*) FILTER (cell = '') AS n_empty,
    count(DISTINCT nullif(cell, '')) AS n_distinct,
    coalesce(max(length(cell)), 0)::INT AS max_length
FROM stored_prices
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (price_type, date_as_of))))
GROUP BY ALL
