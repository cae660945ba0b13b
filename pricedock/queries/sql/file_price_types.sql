-- The type that each price file's name gives.
-- uses: manifest_files name_types
SELECT run_id, file_name, item_id, route, price_type
FROM manifest_files
JOIN name_types USING (file_name, route)
