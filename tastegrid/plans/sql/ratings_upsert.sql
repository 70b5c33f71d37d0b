WITH usable AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
),
usable_events AS (
    SELECT DISTINCT event_id, user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating,
        coalesce(rated_at, received_at) AS event_time
    FROM rating_feed
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
),
latest AS (
    SELECT user_id, asin, rating, event_id, count(*) OVER (PARTITION BY user_id, asin) AS n_events
    FROM usable_events
    QUALIFY row_number() OVER (PARTITION BY user_id, asin ORDER BY event_time DESC, event_id DESC) = 1
),
history AS (
    SELECT user_id, asin, avg(rating) AS rating FROM usable GROUP BY user_id, asin
)
SELECT user_id, asin, coalesce(l.rating, h.rating) AS rating, event_id,
    CASE WHEN event_id IS NULL THEN 'kept' WHEN h.rating IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM history h FULL JOIN latest l USING (user_id, asin)
