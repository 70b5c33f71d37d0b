WITH users AS (
    FROM user_mapping JOIN market_user_factors USING (user_index)
),
items AS (
    FROM item_mapping JOIN market_item_factors USING (item_index)
),
scores AS (
    SELECT user_id, asin, item_index, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score
    FROM users u, items i
),
unseen_lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_index))::INT AS pos
    FROM scores ANTI JOIN cleaned_ratings USING (user_id, asin)
    QUALIFY pos <= 3
)
SELECT user_id, pos, asin, score
FROM unseen_lists
