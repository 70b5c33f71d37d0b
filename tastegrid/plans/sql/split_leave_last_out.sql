WITH current_ratings AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating, event_id, coalesce(rated_at, received_at) AS event_time
    FROM rating_feed
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
    QUALIFY row_number() OVER (PARTITION BY user_id, asin ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT *,
    CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) = 1
        AND count(*) OVER (PARTITION BY user_id) > 1 THEN 'test' ELSE 'train' END AS side
FROM current_ratings
