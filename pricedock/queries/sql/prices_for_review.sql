-- The prices that are not excluded, with traders and pricing days.
-- uses: code_traders excluded_codes
SELECT stored_prices.*, coalesce(traders, []) AS traders, due[1] AS day1, due[2] AS day2
FROM stored_prices
ANTI JOIN excluded_codes USING (geneva_sycode)
LEFT JOIN code_traders USING (geneva_sycode)
LEFT JOIN (
    SELECT me_date, min([coalesce(day1, ''), coalesce(day2, '')]) AS due
    FROM stored_pricing_days
    WHERE me_date <> ''
    GROUP BY me_date
) ON me_date = date_as_of
