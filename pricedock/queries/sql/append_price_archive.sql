-- Each stored row and each loaded row, once.
-- uses: stamped_price_rows
SELECT * EXCLUDE (route) FROM stamped_price_rows
UNION ALL BY NAME
SELECT * FROM stored_prices
