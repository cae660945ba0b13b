-- The price table after loading the uploads.
-- uses: checked_uploads download_records
WITH accepted AS (SELECT * FROM checked_uploads WHERE reason IS NULL)
SELECT * FROM stored_prices ANTI JOIN accepted USING (price_type)
UNION ALL
SELECT c[1], c[2], c[3], c[4], c[5], c[6], c[7], c[8], c[9], price_type, month_end
FROM accepted
JOIN (
    SELECT DISTINCT download_url, list_resize(fields, 9, '') AS c
    FROM download_records
    WHERE record_no > 4 AND list_max(fields) <> ''
) USING (download_url)
