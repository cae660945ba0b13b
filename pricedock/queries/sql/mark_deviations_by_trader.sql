-- Deviations summed up per trader and type.
-- uses: mark_deviations code_traders
SELECT
    coalesce(trader, '') AS trader,
    price_type,
    count(*) AS n_rows,
    count(deviation) AS n_compared,
    count(*) FILTER (is_breach) AS n_breaches,
    avg(deviation) AS mean_deviation,
    max(deviation) AS max_deviation
FROM mark_deviations
LEFT JOIN (SELECT geneva_sycode, unnest(traders) AS trader FROM code_traders) USING (geneva_sycode)
GROUP BY 1, 2
