-- The distinct, filled rows of every sound price file.
-- uses: price_file_rows price_file_verdicts
SELECT DISTINCT
    route,
    item_id,
    coalesce(cells[1], '') AS geneva_sycode,
    coalesce(cells[2], '') AS cusip,
    coalesce(cells[3], '') AS isin,
    coalesce(cells[4], '') AS idc,
    coalesce(cells[5], '') AS pd,
    coalesce(cells[6], '') AS avg_broker_px,
    coalesce(cells[7], '') AS ag_mark,
    coalesce(cells[8], '') AS review_action,
    coalesce(cells[9], '') AS reason
FROM price_file_rows
JOIN price_file_verdicts USING (route, item_id)
WHERE fault IS NULL AND place > 0 AND list_max(cells) <> ''
