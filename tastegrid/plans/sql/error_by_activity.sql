WITH complete AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL
),
predicted AS (
    SELECT user_id, product_id, rating, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS prediction
    FROM complete LEFT JOIN user_factors u USING (user_id) LEFT JOIN product_factors p USING (product_id)
),
banded AS (
    SELECT *,
        (4 ** floor(log2(count(*) OVER (PARTITION BY user_id)) / 2))::BIGINT AS user_band,
        (4 ** floor(log2(count(*) OVER (PARTITION BY product_id)) / 2))::BIGINT AS product_band
    FROM predicted
)
SELECT user_band, product_band, count(*) AS n_rated, count(prediction) AS n_scored,
    sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM banded
GROUP BY user_band, product_band
