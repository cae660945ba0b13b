-- Everything that stops a run.
-- uses: manifest_faults file_faults run_outcomes
SELECT run_id, route AS stage, file_name, item_id, fault FROM file_faults
UNION
SELECT run_id, 'manifest', entry, NULL, fault FROM manifest_faults
UNION
SELECT run_id, route, file_name, item_id, 'no_date'
FROM manifest_files
JOIN run_outcomes USING (run_id)
JOIN run_as_of_dates USING (run_id)
ANTI JOIN file_faults USING (run_id, file_name)
WHERE stage = route AND status = 'failed' AND route <> 'lookup' AND date_as_of IS NULL
