-- Each price that is not excluded, with the distance of its mark from the mean of its quotes.
-- uses: typed_prices excluded_codes
SELECT
    geneva_sycode,
    price_type,
    [
        (quote::DECIMAL(38, 6) * 1000000)::HUGEINT FOR quote IN [idc, pd, avg_broker_px] IF quote > 0
    ] AS quotes,
    if(ag_mark > 0, (ag_mark::DECIMAL(38, 6) * 1000000)::HUGEINT, NULL) AS mark,
    abs(mark * len(quotes) - list_sum(quotes)) AS gap,
    gap / list_sum(quotes) AS deviation,
    gap * 100 > list_sum(quotes) * 3 AS is_breach
FROM typed_prices
ANTI JOIN excluded_codes USING (geneva_sycode)
