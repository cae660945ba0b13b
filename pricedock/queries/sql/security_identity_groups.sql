-- Codes that no neighbour undercuts spread along the links; the smallest to arrive names the group.
WITH RECURSIVE coded AS (
    SELECT geneva_sycode AS code, cusip, isin FROM stored_prices WHERE geneva_sycode <> ''
), claims AS (
    SELECT code, cusip AS identifier FROM coded WHERE regexp_full_match(cusip, '[0-9A-Z]{9}')
    UNION
    SELECT code, isin FROM coded WHERE regexp_full_match(isin, '[0-9A-Z]{12}')
), spokes AS (
    SELECT code, min(code) OVER (PARTITION BY identifier) AS hub FROM claims QUALIFY hub < code
), links AS (
    SELECT code, hub AS neighbour FROM spokes UNION SELECT hub, code FROM spokes
), reached AS (
    SELECT code, code AS origin FROM coded WHERE code NOT IN (SELECT code FROM spokes)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (code) WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY group_code) AS group_size
FROM (SELECT code AS geneva_sycode, min(origin) AS group_code FROM reached GROUP BY code)
