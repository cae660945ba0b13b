-- The files of each valid manifest.
-- uses: manifest_entries manifest_faults
SELECT
    run_id,
    split_part(entry, '->', 1) AS file_name,
    min(pos) AS pos,
    arg_max(split_part(entry, '->', 2), pos) AS item_id,
    CASE WHEN starts_with(file_name, 'lookup') THEN 'lookup'
         WHEN starts_with(file_name, 'RMBS') THEN 'workbook'
         ELSE 'csv'
    END AS route
FROM manifest_entries
ANTI JOIN manifest_faults USING (run_id)
GROUP BY run_id, file_name
