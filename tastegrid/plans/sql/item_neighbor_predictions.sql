WITH complete AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL
),
split AS (
    SELECT user_id, product_id, avg(rating) AS rating, md5(user_id || ':' || product_id || ':42') < 'cccd' AS trains
    FROM complete
    GROUP BY user_id, product_id
),
train AS (
    SELECT * FROM split WHERE trains
),
means AS (
    SELECT product_id, avg(rating) AS mean, count(*) AS n_users FROM train GROUP BY product_id
),
shared AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS n_shared
    FROM train a JOIN train b USING (user_id)
    GROUP BY ALL
),
wanted AS (
    SELECT * FROM split JOIN means USING (product_id) WHERE NOT trains
),
neighbors AS (
    SELECT w.user_id, w.product_id, t.rating - m.mean AS deviation,
        n_shared / (w.n_users + m.n_users - n_shared) AS similarity
    FROM wanted w
    JOIN train t ON t.user_id = w.user_id
    JOIN means m ON m.product_id = t.product_id
    JOIN shared s ON s.product_id = w.product_id AND s.other_id = t.product_id
    QUALIFY row_number() OVER (PARTITION BY w.user_id, w.product_id ORDER BY similarity DESC, t.product_id) <= 20
)
SELECT user_id, product_id, rating, count(similarity)::INT AS n_neighbors,
    mean + coalesce(sum(similarity * deviation) / sum(similarity), 0) AS prediction
FROM wanted LEFT JOIN neighbors USING (user_id, product_id)
GROUP BY user_id, product_id, rating, mean
