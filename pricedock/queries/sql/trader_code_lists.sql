-- Each trader's codes as one list.
SELECT
    coalesce(trader, '') AS trader,
    list_sort(list_distinct(list(nullif(sycode, '')))) AS sycodes,
    len(sycodes) AS n_codes
FROM stored_traders
GROUP BY 1
