-- Header cells that differ from the expected ones.
-- uses: price_file_rows
SELECT
    route,
    item_id,
    col_no::INT AS col_no,
    [
        'GenevaSycode', 'CUSIP', 'ISIN', 'IDC', 'PD', 'AvgBrokerPX', 'AGMark', 'Action', 'Reason'
    ][col_no] AS expected_name,
    replace(cells[col_no], ' ', '') AS found_name
FROM (
    SELECT *, unnest(generate_series(1, greatest(9, len(cells)))) AS col_no
    FROM price_file_rows
    WHERE place = 0 AND cells IS NOT NULL
)
WHERE col_no > 9 OR expected_name IS DISTINCT FROM found_name
