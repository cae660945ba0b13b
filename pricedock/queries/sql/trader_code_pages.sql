-- Each trader's codes in pages of a thousand.
-- uses: trader_code_lists
SELECT trader, skipped // 1000 + 1 AS page_no, sycodes[skipped + 1:skipped + 1000] AS sycodes
FROM (SELECT *, unnest(range(0, n_codes, 1000)) AS skipped FROM trader_code_lists)
