WITH usable_events AS (
    SELECT DISTINCT event_id, user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating,
        coalesce(rated_at, received_at) AS event_time
    FROM rating_feed
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
),
counted AS (
    SELECT event_time::DATE AS rating_day, asin, count(*) AS n_events, avg(rating) AS avg_rating
    FROM usable_events
    GROUP BY ALL
)
SELECT rating_day, (row_number() OVER (PARTITION BY rating_day ORDER BY n_events DESC, asin))::INT AS pos,
    asin, n_events, avg_rating
FROM counted
QUALIFY pos <= 10
