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
counts AS (
    SELECT product_id,
        (SELECT count(*) FROM unseen_lists l WHERE l.product_id = p.product_id) AS n_lists,
        (SELECT count(*) FROM unseen_lists l WHERE l.product_id = p.product_id AND pos = 1) AS n_first,
        (SELECT count(*) FROM seen s WHERE s.product_id = p.product_id) AS n_raters
    FROM product_factors p
)
SELECT *, n_lists / nullif(sum(n_lists) OVER (), 0) AS exposure_share
FROM counts
