WITH usable AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
)
SELECT *, CASE WHEN md5(user_id || ':' || asin || ':42') < 'cccd' THEN 'train' ELSE 'test' END AS side
FROM usable
