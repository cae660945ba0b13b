-- The rows that each run's refresh would store.
-- uses: lookup_grids file_faults
SELECT DISTINCT
    run_id,
    lookup_table,
    if(lookup_table = 'pricing_days', coalesce(cells[1], ''), NULL) AS me_date,
    if(lookup_table = 'pricing_days', coalesce(cells[2], ''), NULL) AS day1,
    if(lookup_table = 'pricing_days', coalesce(cells[3], ''), NULL) AS day2,
    if(lookup_table = 'exclusions', coalesce(cells[1], ''), NULL) AS geneva_sycode,
    if(lookup_table = 'exclusions', coalesce(cells[2], ''), NULL) AS reason,
    if(lookup_table = 'traders', coalesce(cells[1], ''), NULL) AS sycode,
    if(lookup_table = 'traders', coalesce(cells[2], ''), NULL) AS trader
FROM (
    SELECT run_id, lookup_table, unnest(grid[2:]) AS cells
    FROM lookup_grids
    ANTI JOIN file_faults USING (run_id, file_name)
)
WHERE list_max(cells) <> ''
