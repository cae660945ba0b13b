-- The clean rows of every sound CSV file.
-- uses: clean_price_rows
SELECT * EXCLUDE (route) FROM clean_price_rows WHERE route = 'csv'
