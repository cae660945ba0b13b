-- What becomes of each stage of each run.
-- uses: manifest_files manifest_faults file_faults run_as_of_dates
WITH stages AS (
    SELECT
        run_id,
        route,
        stage_no,
        count(file_name) AS n_files,
        count(fault) > 0 OR (n_files > 0 AND route <> 'lookup' AND date_as_of IS NULL) AS fails
    FROM (
        SELECT *, unnest(['lookup', 'workbook', 'csv']) AS route, unnest([1, 2, 3]) AS stage_no
        FROM run_as_of_dates
    )
    LEFT JOIN manifest_files USING (run_id, route)
    LEFT JOIN file_faults USING (run_id, route, file_name)
    GROUP BY run_id, route, stage_no, date_as_of
)
SELECT
    run_id,
    route AS stage,
    n_files,
    CASE WHEN run_id IN (SELECT run_id FROM manifest_faults) THEN 'not_reached'
         WHEN bool_or(fails) OVER earlier THEN 'not_reached'
         WHEN n_files = 0 THEN 'skipped'
         WHEN fails THEN 'failed'
         ELSE 'loaded'
    END AS status
FROM stages
WINDOW earlier AS (PARTITION BY run_id ORDER BY stage_no ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
