-- The traders of each mapped code.
SELECT sycode AS geneva_sycode, list_sort(list_distinct(list(nullif(trader, '')))) AS traders
FROM stored_traders
WHERE sycode <> ''
GROUP BY ALL
