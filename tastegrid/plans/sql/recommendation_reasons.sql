WITH scores AS (
    SELECT user_id, product_id, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM user_factors u, product_factors p
),
unseen_lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id))::INT AS pos
    FROM scores ANTI JOIN ratings USING (user_id, product_id)
    QUALIFY pos <= 3
),
liked AS (
    SELECT DISTINCT user_id, product_id FROM ratings WHERE rating >= 4 AND product_id IS NOT NULL
),
directed AS (
    SELECT product_id, features::DOUBLE[] AS features
    FROM product_factors
    WHERE list_dot_product(features::DOUBLE[], features::DOUBLE[]) > 0
),
reasons AS (
    SELECT r.user_id, r.pos, l.product_id AS because_product_id,
        list_cosine_similarity(a.features, b.features) AS similarity
    FROM unseen_lists r
    JOIN liked l ON l.user_id = r.user_id
    JOIN directed a ON a.product_id = r.product_id
    JOIN directed b ON b.product_id = l.product_id
    QUALIFY row_number() OVER (PARTITION BY r.user_id, r.pos ORDER BY round(similarity, 9) DESC, l.product_id) = 1
)
SELECT user_id, pos, product_id, because_product_id, similarity
FROM unseen_lists LEFT JOIN reasons USING (user_id, pos)
