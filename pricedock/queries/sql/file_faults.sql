-- The first fault of each file that would stop its run.
-- uses: file_price_types price_file_verdicts lookup_grids
SELECT *
FROM (
    SELECT
        run_id,
        file_name,
        item_id,
        route,
        CASE WHEN price_type IS NULL THEN 'name'
             WHEN verdict.item_id IS NULL THEN 'missing'
             ELSE verdict.fault
        END AS fault
    FROM file_price_types
    LEFT JOIN price_file_verdicts verdict USING (route, item_id)
    UNION ALL
    SELECT
        run_id,
        file_name,
        item_id,
        'lookup',
        CASE WHEN NOT bool_and(has_landed) THEN 'missing'
             WHEN bool_or(grid IS NULL) THEN 'malformed'
             WHEN bool_or(
                 list_max([len(cells) FOR cells IN grid]) <> if(lookup_table = 'pricing_days', 3, 2)
             ) THEN 'width'
        END
    FROM lookup_grids
    GROUP BY run_id, file_name, item_id
)
WHERE fault IS NOT NULL
