-- Each element of each manifest; entry is null unless it is a string.
-- uses: manifest_arrays
SELECT run_id, pos::INT AS pos, if(json_type(element) = 'VARCHAR', element ->> '$', NULL) AS entry
FROM (
    SELECT run_id, unnest(elements) AS element, unnest(range(len(elements))) AS pos
    FROM manifest_arrays
)
