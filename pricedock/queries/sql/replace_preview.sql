-- The price table before and after all runs, compared as multisets.
-- uses: load_all_runs
WITH counted AS (
    SELECT
        coalesce(COLUMNS(* EXCLUDE (date_as_of, is_before)), ''),
        count(*) FILTER (is_before) AS n_old,
        count(*) FILTER (NOT is_before) AS n_new
    FROM (SELECT *, true AS is_before FROM stored_prices UNION ALL SELECT *, false FROM load_all_runs)
    GROUP BY ALL
)
SELECT
    price_type,
    sum(n_old)::BIGINT AS n_before,
    sum(n_new)::BIGINT AS n_after,
    sum(least(n_old, n_new))::BIGINT AS n_kept,
    n_before - n_kept AS n_removed,
    n_after - n_kept AS n_added
FROM counted
GROUP BY price_type
