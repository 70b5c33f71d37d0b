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
counted AS (
    SELECT asin, rating, false AS from_feed FROM usable
    UNION ALL
    SELECT asin, rating, true FROM usable_events
)
SELECT asin, count(*) FILTER (NOT from_feed) AS n_history, count(*) FILTER (from_feed) AS n_feed,
    avg(rating) AS avg_rating
FROM counted
GROUP BY asin
