WITH scores AS (
    SELECT user_id, product_id, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM user_factors u, product_factors p
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY score DESC, user_id))::INT AS pos,
    user_id, score
FROM scores ANTI JOIN ratings USING (user_id, product_id)
QUALIFY pos <= 20
