-- Row totals after a load that starts without tables.
-- uses: type_lineage lookup_rows last_lookup_run
SELECT 'prices' AS table_name, price_type, n_rows AS total FROM type_lineage WHERE n_rows > 0
UNION ALL
SELECT lookup_table, '', count(run_id)
FROM (SELECT unnest(['pricing_days', 'exclusions', 'traders']) AS lookup_table)
LEFT JOIN (SELECT * FROM lookup_rows SEMI JOIN last_lookup_run USING (run_id)) USING (lookup_table)
GROUP BY lookup_table
