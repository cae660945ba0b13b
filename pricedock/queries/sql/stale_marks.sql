-- Stretches of three or more month ends with the same mark.
-- uses: month_end_history
WITH marks AS (
    SELECT
        price_type,
        geneva_sycode,
        try_strptime(
            regexp_extract(replace(date_as_of, '0000', '?'), '^ *(\d\d?/\d\d?/\d{4}) *$', 1),
            '%m/%d/%Y'
        )::DATE AS month_end,
        max(try_cast(
            regexp_extract(ag_mark, '^ *(-?[0-9]{1,12}(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(18, 6)
        )) AS mark
    FROM month_end_history
    GROUP BY ALL
), stretches AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY price_type, geneva_sycode ORDER BY month_end)
            - row_number() OVER (PARTITION BY price_type, geneva_sycode, mark ORDER BY month_end)
            AS stretch
    FROM marks
    WHERE geneva_sycode <> '' AND month_end IS NOT NULL AND mark IS NOT NULL
)
SELECT
    price_type,
    geneva_sycode,
    min(month_end) AS first_date,
    max(month_end) AS last_date,
    count(*) AS n_dates,
    mark
FROM stretches
GROUP BY price_type, geneva_sycode, mark, stretch
HAVING count(*) >= 3
