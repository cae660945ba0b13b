-- Each run with the elements of its manifest, or null if that is not a JSON array.
-- uses: json_documents
SELECT
    run_id,
    triggered_at,
    CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
FROM load_runs
LEFT JOIN json_documents ON document = manifest
