-- The month end of each run.
-- uses: lookup_grids
SELECT run_id, nullif(grid[2][1], '') AS date_as_of
FROM load_runs
LEFT JOIN (SELECT * FROM lookup_grids WHERE lookup_table = 'pricing_days') USING (run_id)
