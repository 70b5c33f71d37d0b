WITH scores AS (
    SELECT user_id, product_id, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM user_factors u, product_factors p
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id))::INT AS pos FROM scores
),
liked AS (
    SELECT DISTINCT user_id, product_id FROM ratings WHERE rating >= 4 AND product_id IS NOT NULL
),
cutoffs AS (
    SELECT unnest([3, 10]) AS k
),
per_user AS (
    SELECT k, user_id, count(*) AS n_liked, count(*) FILTER (pos <= k) AS hits,
        coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= k), 0) AS gain
    FROM cutoffs, liked JOIN user_factors USING (user_id) LEFT JOIN ranked USING (user_id, product_id)
    GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS mean_precision, avg(hits / n_liked) AS mean_recall,
    avg((hits > 0)::INT) AS hit_rate,
    avg(gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(k, n_liked))])) AS mean_ndcg
FROM cutoffs LEFT JOIN per_user USING (k)
GROUP BY k
