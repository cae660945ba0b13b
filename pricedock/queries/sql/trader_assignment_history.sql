-- The stretches of runs that list the same traders for a code.
-- uses: lookup_rows
WITH listed AS (
    SELECT sycode, triggered_at, run_id, [t FOR t IN list(trader ORDER BY trader) IF t <> ''] AS traders
    FROM lookup_rows
    JOIN load_runs USING (run_id)
    WHERE sycode <> ''
    GROUP BY sycode, triggered_at, run_id
), changes AS (
    SELECT *, traders IS DISTINCT FROM lag(traders) OVER in_time AS has_changed
    FROM listed
    WINDOW in_time AS (PARTITION BY sycode ORDER BY triggered_at, run_id)
), numbered AS (
    SELECT *, sum(has_changed::INT) OVER (PARTITION BY sycode ORDER BY triggered_at, run_id) AS version
    FROM changes
)
SELECT
    sycode,
    version::INT AS version,
    traders,
    count(*) AS n_runs,
    min(triggered_at) AS valid_from,
    lead(min(triggered_at)) OVER (PARTITION BY sycode ORDER BY version) AS valid_to
FROM numbered
GROUP BY sycode, version, traders
