-- Each workbook's sheets in order.
-- uses: json_members
WITH lists AS (
    SELECT
        item_id,
        CASE WHEN json_type(member) = 'ARRAY' THEN json_extract(member, '$[*]') END AS sheets
    FROM (SELECT DISTINCT item_id, payload FROM sheet_lists)
    LEFT JOIN (SELECT * FROM json_members WHERE member_name = 'value') USING (payload)
), named AS (
    SELECT
        item_id,
        sheet_pos,
        list_filter(
            list_zip(json_keys(sheet), json_extract(sheet, '$.*')), lambda pair: pair[1] = 'name'
        )[-1][2] AS name
    FROM (
        SELECT item_id, unnest(sheets) AS sheet, unnest(range(len(sheets))) AS sheet_pos FROM lists
    )
)
SELECT item_id, sheet_pos::INT AS sheet_pos, name ->> '$' AS sheet_name
FROM named
WHERE json_type(name) = 'VARCHAR'
UNION ALL
SELECT item_id, -1, NULL FROM lists WHERE sheets IS NULL
