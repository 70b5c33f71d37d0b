WITH typed AS (
    SELECT user_id, asin, rating AS rating_text,
        CASE WHEN regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(rating AS DOUBLE) END AS rating
    FROM cleaned_ratings
)
SELECT user_id, asin,
    CASE WHEN user_id IS NOT NULL THEN dense_rank() OVER (ORDER BY user_id NULLS LAST) - 1 END AS user_index,
    CASE WHEN asin IS NOT NULL THEN dense_rank() OVER (ORDER BY asin NULLS LAST) - 1 END AS item_index,
    rating,
    CASE WHEN asin IS NOT NULL THEN avg(rating) OVER (PARTITION BY asin) END AS item_avg_rating
FROM typed
