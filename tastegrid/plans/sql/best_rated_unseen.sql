WITH usable AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
),
candidates AS (
    SELECT asin, avg(rating) AS avg_rating FROM usable GROUP BY asin HAVING count(*) >= 10
),
users AS (
    SELECT DISTINCT user_id FROM cleaned_ratings WHERE user_id IS NOT NULL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(avg_rating, 9) DESC, asin))::INT AS pos,
    asin, avg_rating
FROM (SELECT * FROM users, candidates) ANTI JOIN cleaned_ratings USING (user_id, asin)
QUALIFY pos <= 3
