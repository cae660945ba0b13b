-- The numbered lines of each download that is UTF-8.
SELECT download_url, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM (
    SELECT
        download_url,
        string_split_regex(
            try(decode(file_bytes)), '\r\n|[\n\r\x0B\x0C\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]'
        ) AS pieces,
        if(pieces[-1] = '', pieces[:len(pieces) - 1], pieces) AS lines
    FROM (SELECT DISTINCT download_url, file_bytes FROM csv_downloads)
)
