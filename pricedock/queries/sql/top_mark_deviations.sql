-- The ten greatest deviations of each type, one per code.
-- uses: mark_deviations
SELECT
    price_type,
    row_number() OVER (
        PARTITION BY price_type ORDER BY max(deviation) DESC, geneva_sycode
    )::INT AS place,
    geneva_sycode,
    max(deviation) AS deviation
FROM mark_deviations
WHERE geneva_sycode <> '' AND deviation IS NOT NULL
GROUP BY price_type, geneva_sycode
QUALIFY place <= 10
