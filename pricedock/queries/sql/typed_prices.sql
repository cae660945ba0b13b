-- The stored prices with real numbers and dates.
SELECT
    geneva_sycode,
    cusip,
    isin,
    amounts[1] AS idc,
    amounts[2] AS pd,
    amounts[3] AS avg_broker_px,
    amounts[4] AS ag_mark,
    review_action,
    reason,
    price_type,
    month_end AS date_as_of,
    (n_filled - list_count(amounts) - (month_end IS NOT NULL)::INT)::INT AS n_unreadable
FROM (
    SELECT
        *,
        [idc, pd, avg_broker_px, ag_mark] AS cells,
        [try_cast(
            regexp_extract(cell, '^ *(-?[0-9]{1,12}(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(18, 6)
        ) FOR cell IN cells] AS amounts,
        try_strptime(
            regexp_extract(replace(date_as_of, '0000', '?'), '^ *(\d\d?/\d\d?/\d{4}) *$', 1),
            '%m/%d/%Y'
        )::DATE AS month_end,
        len([cell FOR cell IN cells || [date_as_of] IF trim(cell, ' ') <> '']) AS n_filled
    FROM stored_prices
)
