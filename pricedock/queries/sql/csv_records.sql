-- Every distinct CSV line, split into fields.
SELECT
    item_id,
    line_no,
    CASE WHEN line_no < 4 THEN 'preamble' WHEN line_no = 4 THEN 'header' ELSE 'data' END AS line_role,
    CASE WHEN line = '' THEN []
         WHEN NOT unclosed THEN [
             if(starts_with(field, '"'),
                replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(field, '^"(?:[^"]|"")*"', ''),
                field)
             FOR field IN raw_fields
         ]
    END AS fields,
    unclosed
FROM (
    SELECT DISTINCT
        item_id,
        line_no,
        coalesce(line_text, '') AS line,
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS raw_fields,
        regexp_full_match(raw_fields[-1], '"(?:[^"]|"")*') AS unclosed
    FROM csv_lines
)
