-- The last run whose lookup workbook is sound, if there is one.
-- uses: first_lookup_files file_faults
SELECT run_id
FROM first_lookup_files
JOIN load_runs USING (run_id)
ANTI JOIN file_faults USING (run_id, file_name)
QUALIFY row_number() OVER (ORDER BY triggered_at DESC, run_id DESC) = 1
