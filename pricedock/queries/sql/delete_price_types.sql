-- The stored prices of the types that no file name gives.
-- uses: file_price_types
SELECT * FROM stored_prices ANTI JOIN file_price_types USING (price_type)
