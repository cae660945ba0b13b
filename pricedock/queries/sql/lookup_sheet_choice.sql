-- The sheet that feeds each lookup table of each run.
-- uses: first_lookup_files sheet_catalog
SELECT run_id, lookup_table, file_name, item_id, arg_max(sheet_name, sheet_pos) AS sheet_name
FROM (
    SELECT *, unnest(['pricing_days', 'exclusions', 'traders']) AS lookup_table
    FROM first_lookup_files
)
LEFT JOIN (
    SELECT
        *,
        CASE sheet_name
            WHEN 'PricingDays' THEN 'pricing_days'
            WHEN 'SycodeToExclude' THEN 'exclusions'
            ELSE 'traders'
        END AS lookup_table
    FROM sheet_catalog
) USING (item_id, lookup_table)
GROUP BY ALL
