-- For each price route, taken alone, the files of the last run that replaces each type.
-- uses: file_price_types file_faults run_as_of_dates
SELECT file.*, date_as_of
FROM file_price_types file
JOIN run_as_of_dates USING (run_id)
JOIN load_runs USING (run_id)
WHERE date_as_of IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM file_faults faulty
    WHERE faulty.run_id = file.run_id AND faulty.route IN ('lookup', file.route)
)
QUALIFY rank() OVER (PARTITION BY route, price_type ORDER BY triggered_at DESC, run_id DESC) = 1
