-- The price type that each file name gives. DuckDB maps case one character to one, so the
-- mappings that take more are spelled out: sharp s, the digraphs, final sigma and dotted I.
-- uses: manifest_files download_status
SELECT
    file_name,
    route,
    CASE route
        WHEN 'workbook' THEN split_part(split_part(file_name, '.xlsx', 1), '- ', 2)
        ELSE split_part(split_part(file_name, '.csv', 1), 'Price', 2)
    END AS raw,
    MAP {'ß': 'Ss', 'ǆ': 'ǅ', 'ǉ': 'ǈ', 'ǌ': 'ǋ', 'ǳ': 'ǲ'}[lower(raw[1])] AS titled,
    replace(regexp_replace(raw, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')[2:], 'İ', 'i' || chr(775)) AS rest,
    nullif(coalesce(titled, upper(raw[1])) || lower(rest), '') AS price_type
FROM (
    SELECT file_name, route FROM manifest_files WHERE route <> 'lookup'
    UNION SELECT file_name, 'csv' FROM download_status
)
