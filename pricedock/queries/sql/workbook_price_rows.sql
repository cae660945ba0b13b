-- The clean rows of every sound price workbook.
-- uses: clean_price_rows
SELECT * EXCLUDE (route) FROM clean_price_rows WHERE route = 'workbook'
