-- The codes that are left out of the price review.
SELECT DISTINCT geneva_sycode FROM stored_exclusions WHERE geneva_sycode <> ''
