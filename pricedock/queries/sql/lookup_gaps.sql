-- Codes on which prices, exclusions and traders disagree.
-- uses: code_traders excluded_codes
WITH priced AS (
    SELECT geneva_sycode, count(*) AS n_rows FROM stored_prices WHERE geneva_sycode <> '' GROUP BY ALL
), findings AS (
    SELECT geneva_sycode, 'no_trader' AS finding
    FROM priced
    ANTI JOIN excluded_codes USING (geneva_sycode)
    ANTI JOIN (SELECT * FROM code_traders WHERE len(traders) > 0) USING (geneva_sycode)
    UNION ALL
    SELECT geneva_sycode, 'many_traders' FROM code_traders WHERE len(traders) > 1
    UNION ALL
    SELECT geneva_sycode, 'mapped_not_priced' FROM code_traders ANTI JOIN priced USING (geneva_sycode)
    UNION ALL
    SELECT geneva_sycode, if(n_rows IS NULL, 'excluded_not_priced', 'excluded_but_priced')
    FROM excluded_codes
    LEFT JOIN priced USING (geneva_sycode)
)
SELECT geneva_sycode, finding, coalesce(n_rows, 0) AS n_price_rows
FROM findings
LEFT JOIN priced USING (geneva_sycode)
