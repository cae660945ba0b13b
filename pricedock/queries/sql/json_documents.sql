-- The manifests and payloads that are strict JSON. DuckDB also takes trailing commas and NaN.
SELECT document
FROM (
    SELECT manifest AS document FROM load_runs
    UNION SELECT payload FROM sheet_lists
    UNION SELECT payload FROM sheet_ranges
    UNION SELECT payload FROM file_descriptors
)
WHERE json_valid(document) AND NOT regexp_matches(
    regexp_replace(document, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
)
