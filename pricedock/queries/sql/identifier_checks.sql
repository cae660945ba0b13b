-- CUSIPs and ISINs with a wrong shape or check digit.
WITH counted AS (
    SELECT id_kind, identifier, count(*) AS n_rows
    FROM stored_prices UNPIVOT (identifier FOR id_kind IN (cusip, isin))
    WHERE identifier <> ''
    GROUP BY ALL
), summed AS (
    SELECT
        *,
        regexp_full_match(
            identifier, if(id_kind = 'cusip', '[0-9A-Z]{8}[0-9]', '[A-Z]{2}[0-9A-Z]{9}[0-9]')
        ) AS has_shape,
        [
            instr('123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', symbol)
            FOR symbol IN string_split(identifier, '')
        ] AS worths,
        if(id_kind = 'cusip', worths, string_split(array_to_string(worths, ''), '')::INT[]) AS terms,
        [term * (1 + (len(terms) - place) % 2) FOR term, place IN terms] AS doubled,
        list_sum([term // 10 + term % 10 FOR term IN doubled]) AS digit_sum
    FROM counted
)
SELECT id_kind, identifier, if(has_shape, 'check_digit', 'shape') AS fault, n_rows
FROM summed
WHERE NOT has_shape OR digit_sum % 10 <> 0
