-- Both forms of each sheet as a list of rows, or null where a form is unreadable.
-- uses: json_members
SELECT
    item_id,
    sheet_name,
    member_name AS cell_form,
    CASE WHEN list_distinct(json_type(member, '$[*]')) = ['ARRAY']
          AND NOT list_has_any(json_type(member, '$[*][*]'), ['ARRAY', 'OBJECT'])
        THEN from_json(member, '[["VARCHAR"]]')
    END AS grid
FROM (
    SELECT DISTINCT item_id, sheet_name, payload, unnest(['values', 'text']) AS member_name
    FROM sheet_ranges
)
LEFT JOIN json_members USING (payload, member_name)
