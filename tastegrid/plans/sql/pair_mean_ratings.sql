WITH usable AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
)
SELECT user_id, asin, avg(rating) AS rating, count(*) AS n_ratings, count(DISTINCT rating) > 1 AS conflicting
FROM usable
GROUP BY user_id, asin
