WITH scores AS (
    SELECT user_id, product_id, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM user_factors u, product_factors p
),
unseen_lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id))::INT AS pos
    FROM scores ANTI JOIN ratings USING (user_id, product_id)
    QUALIFY pos <= 3
),
seen AS (
    SELECT DISTINCT user_id, product_id FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL
),
audiences AS (
    SELECT product_id, count(*) AS n_users FROM seen GROUP BY product_id
),
strangers AS (
    SELECT DISTINCT user_id FROM ratings ANTI JOIN user_factors USING (user_id) WHERE user_id IS NOT NULL
),
popular_lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY n_users DESC, product_id))::INT AS pos
    FROM (SELECT * FROM strangers, audiences) ANTI JOIN seen USING (user_id, product_id)
    QUALIFY pos <= 3
)
SELECT user_id, pos, product_id, 'model' AS source, score FROM unseen_lists
UNION ALL
SELECT user_id, pos, product_id, 'popular', NULL FROM popular_lists
