WITH usable AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT asin) AS n_items, avg(rating) AS mean_rating,
    stddev_pop(rating) AS sd_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM usable
GROUP BY user_id
