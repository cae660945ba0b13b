-- Identifier and price cells whose value is not what is shown.
-- uses: sheet_rows
WITH cells AS (
    SELECT
        item_id,
        cell_form,
        row_no,
        col_no::INT AS col_no,
        coalesce(cells[col_no], '') AS cell,
        try_cast(
            regexp_extract(cell, '^ *(-?[0-9]{1,12}(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(18, 6)
        ) AS amount
    FROM (
        SELECT *, unnest(generate_series(1, 7)) AS col_no
        FROM sheet_rows
        WHERE sheet_name = 'sheetname' AND row_no > 0
    )
)
SELECT item_id, row_no, col_no, loaded.cell AS loaded_text, shown.cell AS shown_text
FROM cells loaded
JOIN cells shown USING (item_id, row_no, col_no)
WHERE loaded.cell_form = 'values'
    AND shown.cell_form = 'text'
    AND loaded.cell <> shown.cell
    AND (col_no > 3 AND loaded.amount = shown.amount) IS NOT TRUE
