-- The three lookup tables after all refreshes.
-- uses: lookup_rows last_lookup_run
SELECT * EXCLUDE (run_id) FROM lookup_rows SEMI JOIN last_lookup_run USING (run_id)
UNION ALL BY NAME
SELECT *
FROM (
    SELECT 'pricing_days' AS lookup_table, * FROM stored_pricing_days
    UNION ALL BY NAME
    SELECT 'exclusions' AS lookup_table, * FROM stored_exclusions
    UNION ALL BY NAME
    SELECT 'traders' AS lookup_table, * FROM stored_traders
)
WHERE NOT EXISTS (SELECT 1 FROM last_lookup_run)
