-- Every cell of every readable form of a sheet.
-- uses: sheet_rows
SELECT * EXCLUDE (cells), generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS cell
FROM sheet_rows
