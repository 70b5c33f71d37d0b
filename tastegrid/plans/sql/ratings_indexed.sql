WITH usable AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
)
SELECT user_index, item_index, rating
FROM usable JOIN user_mapping USING (user_id) JOIN item_mapping USING (asin)
