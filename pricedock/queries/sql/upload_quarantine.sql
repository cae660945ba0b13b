-- The uploads that are not loaded.
-- uses: checked_uploads
SELECT item_id, file_name, download_url, reason FROM checked_uploads WHERE reason IS NOT NULL
