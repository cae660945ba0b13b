-- The top-level members of each JSON object. Of a repeated member the last counts.
-- uses: json_documents
SELECT document AS payload, member_name, arg_max(member, place) AS member
FROM (
    SELECT
        document,
        unnest(json_keys(document)) AS member_name,
        unnest(json_extract(document, '$.*')) AS member,
        generate_subscripts(json_keys(document), 1) AS place
    FROM json_documents
)
GROUP BY document, member_name
