WITH usable AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
),
split AS (
    SELECT *, md5(user_id || ':' || asin || ':42') < 'cccd' AS trains FROM usable
),
predicted AS (
    SELECT 'global_mean' AS predictor, trains, rating - avg(rating) FILTER (trains) OVER () AS miss FROM split
    UNION ALL
    SELECT 'user_mean', trains, rating - avg(rating) FILTER (trains) OVER (PARTITION BY user_id) FROM split
    UNION ALL
    SELECT 'item_mean', trains, rating - avg(rating) FILTER (trains) OVER (PARTITION BY asin) FROM split
    UNION ALL
    SELECT unnest(['global_mean', 'user_mean', 'item_mean']), true, NULL
),
per_side AS (
    SELECT predictor, trains, count(miss) AS n_scored, sqrt(avg(miss ** 2)) AS rmse
    FROM predicted
    GROUP BY predictor, trains
)
SELECT predictor, CASE WHEN trains THEN 'train' ELSE 'test' END AS evaluated_on, n_scored, rmse
FROM per_side
WHERE trains OR n_scored > 0
QUALIFY row_number() OVER (PARTITION BY predictor ORDER BY trains) = 1
