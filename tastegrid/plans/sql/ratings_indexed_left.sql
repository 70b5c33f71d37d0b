WITH typed AS (
    SELECT user_id, asin, rating AS rating_text,
        CASE WHEN regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(rating AS DOUBLE) END AS rating
    FROM cleaned_ratings
)
SELECT user_index, item_index, rating
FROM typed LEFT JOIN user_mapping USING (user_id) LEFT JOIN item_mapping USING (asin)
