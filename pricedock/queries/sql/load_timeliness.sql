-- The first load of each month's day-1 and day-2 prices against its due day.
-- uses: loaded_files lookup_grids
SELECT
    price_type,
    date_as_of,
    run_id,
    make_timestamp(epoch_us(triggered_at))::DATE AS loaded_on,
    try_strptime(
        regexp_extract(replace(due_cell, '0000', '?'), '^ *(\d\d?/\d\d?/\d{4}) *$', 1),
        '%m/%d/%Y'
    )::DATE AS due_on,
    (loaded_on - due_on)::INT AS days_late
FROM (
    SELECT loaded_files.*, grid[2][if(ends_with(price_type, '1'), 2, 3)] AS due_cell
    FROM loaded_files
    JOIN lookup_grids USING (run_id)
    WHERE lookup_table = 'pricing_days' AND regexp_matches(price_type, '[dD][aA][yY][12]$')
    QUALIFY row_number() OVER (PARTITION BY price_type, date_as_of ORDER BY turn) = 1
)
