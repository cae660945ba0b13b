-- The row total of each target table.
SELECT *, total = 0 AS is_empty
FROM (
    SELECT 'prices' AS table_name, count(*) AS total FROM stored_prices
    UNION ALL
    SELECT 'pricing_days', count(*) FROM stored_pricing_days
    UNION ALL
    SELECT 'exclusions', count(*) FROM stored_exclusions
    UNION ALL
    SELECT 'traders', count(*) FROM stored_traders
)
