-- Where the newest descriptor of each upload leads.
-- uses: json_members
WITH newest AS (
    SELECT item_id, payload
    FROM file_descriptors
    QUALIFY 1 = row_number() OVER (
        PARTITION BY item_id ORDER BY fetched_at DESC, payload DESC NULLS LAST
    )
), described AS (
    SELECT
        item_id,
        max(member ->> '$') FILTER (member_name = 'name') AS file_name,
        max(member ->> '$') FILTER (member_name = '@drive.downloadUrl') AS download_url
    FROM newest
    LEFT JOIN (SELECT * FROM json_members WHERE json_type(member) = 'VARCHAR') USING (payload)
    GROUP BY item_id
)
SELECT DISTINCT
    item_id,
    file_name,
    download_url,
    octet_length(file_bytes) AS n_bytes,
    CASE WHEN download_url IS NULL THEN 'no_link'
         WHEN file_bytes IS NULL THEN 'not_downloaded'
         WHEN try(decode(file_bytes)) IS NULL THEN 'not_utf8'
         ELSE 'ok'
    END AS status
FROM described
LEFT JOIN csv_downloads USING (download_url)
