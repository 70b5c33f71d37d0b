WITH scores AS (
    SELECT user_id, product_id, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM user_factors u, product_factors p
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id))::INT AS pos FROM scores
),
lists AS (
    SELECT user_id, list({'product_id': product_id, 'score': score} ORDER BY pos) AS listed
    FROM ranked
    WHERE pos <= 3
    GROUP BY user_id
)
SELECT user_id, coalesce(listed, []) AS recommendations
FROM user_factors LEFT JOIN lists USING (user_id)
