-- The marks of the four pricing rounds side by side.
SELECT
    book,
    coalesce(date_as_of, '') AS date_as_of,
    geneva_sycode,
    max(mark) FILTER (pricing_round = 'prelim') AS prelim_mark,
    max(mark) FILTER (pricing_round = 'day1') AS day1_mark,
    max(mark) FILTER (pricing_round = 'day2') AS day2_mark,
    max(mark) FILTER (pricing_round = 'final') AS final_mark,
    (final_mark::DECIMAL(19, 6) - prelim_mark)::DECIMAL(19, 6) AS mark_move
FROM (
    SELECT
        *,
        regexp_extract(lower(price_type), '(?s)^(.*) ', 1) AS book,
        split_part(lower(price_type), ' ', -1) AS pricing_round,
        try_cast(
            regexp_extract(ag_mark, '^ *(-?[0-9]{1,12}(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(18, 6)
        ) AS mark
    FROM stored_prices
)
WHERE pricing_round IN ('prelim', 'day1', 'day2', 'final') AND geneva_sycode <> '' AND mark IS NOT NULL
GROUP BY 1, 2, 3
