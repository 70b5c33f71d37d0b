WITH scores AS (
    SELECT user_id, product_id, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM user_factors u, product_factors p
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id))::INT AS pos FROM scores
),
names AS (
    SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id
)
SELECT user_id, product_id, score, product_name,
    row_number() OVER (ORDER BY user_id DESC, score DESC, product_id) AS row_no
FROM ranked LEFT JOIN names USING (product_id)
WHERE pos <= 3 AND score > 0
