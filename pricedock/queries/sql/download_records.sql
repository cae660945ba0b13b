-- The records of each download, whose quoted cells may run over several lines.
-- uses: download_lines
WITH files AS (
    SELECT
        download_url,
        string_agg(line_text || chr(10), '' ORDER BY line_no) AS whole,
        '(?:"(?:[^"]|"")*"?)?[^,\n]*' AS field
    FROM download_lines
    GROUP BY download_url
), cut AS (
    SELECT *, regexp_extract_all(whole, field || '(?:,' || field || ')*(?:\n|$)') AS texts
    FROM files
), records AS (
    SELECT download_url, generate_subscripts(texts, 1) AS record_no, unnest(texts) AS with_ends
    FROM cut
)
SELECT
    download_url,
    record_no,
    regexp_extract_all(
        ',' || replace(with_ends, chr(10), ''), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1
    ) AS raw_fields,
    [
        if(starts_with(field, '"'),
           replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
               || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
           field)
        FOR field IN raw_fields
    ] AS fields,
    regexp_full_match(raw_fields[-1], '"(?:[^"]|"")*') AS unclosed
FROM records
WHERE with_ends <> ''
