-- The price files of the stages that load; turn numbers those stages in the order of loading.
-- uses: file_price_types run_outcomes
SELECT
    file_price_types.*,
    triggered_at,
    date_as_of,
    dense_rank() OVER (ORDER BY triggered_at, run_id, route = 'csv') AS turn
FROM file_price_types
JOIN run_outcomes USING (run_id)
JOIN run_as_of_dates USING (run_id)
JOIN load_runs USING (run_id)
WHERE stage = route AND status = 'loaded'
