WITH typed AS (
    SELECT user_id, asin, rating AS rating_text,
        CASE WHEN regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(rating AS DOUBLE) END AS rating
    FROM cleaned_ratings
)
SELECT *,
    CASE
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN asin IS NULL THEN 'missing_item'
        WHEN rating_text IS NULL OR regexp_full_match(rating_text, ' *') THEN 'missing_rating'
        WHEN rating IS NULL THEN 'bad_rating'
        ELSE 'ok' END AS status,
    coalesce(rating < 1 OR rating > 5, false) AS off_scale
FROM typed
