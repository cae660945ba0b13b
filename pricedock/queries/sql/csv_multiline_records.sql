-- Each file is put together as one text, and cut into records at the line ends outside quotes.
-- U+E000 marks the line ends, so no line may hold it.
WITH files AS (
    SELECT
        item_id,
        string_agg(coalesce(line_text, '') || chr(57344), '' ORDER BY line_no) AS whole,
        '(?:"(?:[^"]|"")*"?)?[^,\x{E000}]*' AS field
    FROM (SELECT DISTINCT * FROM csv_lines)
    GROUP BY item_id
), cut AS (
    SELECT item_id, regexp_extract_all(whole, field || '(?:,' || field || ')*(?:\x{E000}|$)') AS texts
    FROM files
), records AS (
    SELECT
        item_id,
        record_no,
        replace(with_ends, chr(57344), '') AS joined,
        length(with_ends) - length(joined) AS n_lines,
        sum(n_lines) OVER (PARTITION BY item_id ORDER BY record_no) AS last_place,
        regexp_extract_all(',' || joined, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS raw_fields
    FROM (
        SELECT item_id, generate_subscripts(texts, 1) AS record_no, unnest(texts) AS with_ends FROM cut
    )
    WHERE with_ends <> ''
), places AS (
    SELECT DISTINCT item_id, line_no, dense_rank() OVER (PARTITION BY item_id ORDER BY line_no) AS place
    FROM csv_lines
)
SELECT
    r.item_id,
    record_no,
    opening.line_no AS first_line,
    closing.line_no AS last_line,
    [
        if(starts_with(field, '"'),
           replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
               || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
           field)
        FOR field IN if(joined = '', [], raw_fields)
    ] AS fields,
    regexp_full_match(raw_fields[-1], '"(?:[^"]|"")*') AS unclosed
FROM records r
JOIN places opening ON opening.item_id = r.item_id AND opening.place = last_place - n_lines + 1
JOIN places closing ON closing.item_id = r.item_id AND closing.place = last_place
