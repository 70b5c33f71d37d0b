WITH complete AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL
),
predicted AS (
    SELECT user_id, product_id, rating, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS prediction
    FROM complete LEFT JOIN user_factors u USING (user_id) LEFT JOIN product_factors p USING (product_id)
)
SELECT count(*) AS n_rated, count(prediction) AS n_scored,
    sqrt(avg((rating - prediction) ** 2)) AS rmse,
    avg(abs(rating - prediction)) AS mae,
    stddev_pop(rating) FILTER (prediction IS NOT NULL) AS baseline_rmse
FROM predicted
