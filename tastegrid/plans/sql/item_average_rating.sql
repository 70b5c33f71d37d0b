WITH typed AS (
    SELECT user_id, asin, rating AS rating_text,
        CASE WHEN regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(rating AS DOUBLE) END AS rating
    FROM cleaned_ratings
)
SELECT asin, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM typed
GROUP BY asin
