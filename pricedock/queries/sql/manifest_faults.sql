-- Why manifests are refused.
-- uses: manifest_arrays manifest_entries
SELECT run_id, -1 AS pos, NULL::VARCHAR AS entry, 'not_an_array' AS fault
FROM manifest_arrays
WHERE elements IS NULL
UNION ALL
SELECT
    run_id,
    pos,
    entry,
    CASE WHEN entry IS NULL THEN 'not_a_string'
         WHEN contains(entry, '->') THEN 'many_arrows'
         ELSE 'no_arrow'
    END
FROM manifest_entries
WHERE entry IS NULL OR len(string_split(entry, '->')) <> 2
