-- What became of the data rows of each sound price file.
-- uses: price_file_rows price_file_verdicts clean_price_rows
SELECT
    route,
    item_id,
    count(*) FILTER (place > 0) AS n_read,
    count(*) FILTER (place > 0 AND coalesce(list_max(cells), '') = '') AS n_blank,
    n_read - n_blank - coalesce(kept, 0) AS n_repeats,
    coalesce(kept, 0) AS n_kept
FROM price_file_rows
JOIN price_file_verdicts USING (route, item_id)
LEFT JOIN (
    SELECT route, item_id, count(*) AS kept FROM clean_price_rows GROUP BY ALL
) USING (route, item_id)
WHERE fault IS NULL
GROUP BY route, item_id, kept
