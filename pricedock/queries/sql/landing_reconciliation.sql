-- Named items against landed ones.
-- uses: manifest_files
WITH named AS (
    SELECT item_id, count(DISTINCT run_id) AS n_runs, min(triggered_at) AS first_named_at
    FROM manifest_files
    JOIN load_runs USING (run_id)
    GROUP BY item_id
), landed AS (
    SELECT item_id, max(landed_at) AS complete_at
    FROM (
        SELECT item_id, landed_at FROM sheet_lists
        UNION ALL
        SELECT item_id, landed_at FROM sheet_ranges
        UNION ALL
        SELECT item_id, landed_at FROM csv_lines
    )
    GROUP BY item_id
)
SELECT
    item_id,
    coalesce(n_runs, 0) AS n_runs,
    first_named_at,
    complete_at,
    CASE WHEN first_named_at IS NULL THEN 'unlisted'
         WHEN complete_at IS NULL THEN 'missing'
         WHEN complete_at > first_named_at THEN 'late'
         ELSE 'on_time'
    END AS status
FROM named
FULL JOIN landed USING (item_id)
