-- The clean rows of the files that load, with type and month end.
-- uses: loaded_rows
SELECT * EXCLUDE (turn) FROM loaded_rows
