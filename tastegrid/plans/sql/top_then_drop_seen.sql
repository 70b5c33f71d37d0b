WITH scores AS (
    SELECT user_id, product_id, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM user_factors u, product_factors p
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id))::INT AS pos FROM scores
),
best AS (
    SELECT user_id, product_id, score, pos AS model_pos FROM ranked WHERE pos <= 3
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY model_pos))::INT AS pos, product_id, score, model_pos
FROM best ANTI JOIN ratings USING (user_id, product_id)
