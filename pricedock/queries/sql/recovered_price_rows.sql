-- The clean rows of the CSV files that have an unclosed line, yet are sound when read by record.
-- uses: csv_records csv_multiline_records
SELECT DISTINCT
    item_id,
    coalesce(fields[1], '') AS geneva_sycode,
    coalesce(fields[2], '') AS cusip,
    coalesce(fields[3], '') AS isin,
    coalesce(fields[4], '') AS idc,
    coalesce(fields[5], '') AS pd,
    coalesce(fields[6], '') AS avg_broker_px,
    coalesce(fields[7], '') AS ag_mark,
    coalesce(fields[8], '') AS review_action,
    coalesce(fields[9], '') AS reason
FROM csv_multiline_records
SEMI JOIN (
    SELECT item_id
    FROM csv_records
    GROUP BY item_id
    HAVING bool_or(unclosed) AND count(*) FILTER (line_no BETWEEN 1 AND 4) = 4
) USING (item_id)
SEMI JOIN (
    SELECT item_id
    FROM csv_multiline_records
    GROUP BY item_id
    HAVING NOT bool_or(unclosed) AND max(len(fields)) = 9
) USING (item_id)
WHERE record_no > 4 AND list_max(fields) <> ''
