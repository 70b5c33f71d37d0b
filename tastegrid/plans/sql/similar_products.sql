WITH directed AS (
    SELECT product_id, features::DOUBLE[] AS features
    FROM product_factors
    WHERE list_dot_product(features::DOUBLE[], features::DOUBLE[]) > 0
),
compared AS (
    SELECT a.product_id, b.product_id AS similar_product_id, list_cosine_similarity(a.features, b.features) AS similarity
    FROM directed a JOIN directed b ON a.product_id <> b.product_id
)
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, similar_product_id))::INT AS pos,
    similar_product_id, similarity
FROM compared
QUALIFY pos <= 10
