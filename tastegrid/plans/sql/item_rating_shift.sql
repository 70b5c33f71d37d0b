WITH usable AS (
    SELECT asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
),
usable_events AS (
    SELECT DISTINCT event_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM rating_feed
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
),
earlier AS (
    SELECT asin, count(*) AS n_earlier, avg(rating) AS earlier_mean FROM usable GROUP BY asin
),
recent AS (
    SELECT asin, count(*) AS n_recent, avg(rating) AS recent_mean FROM usable_events GROUP BY asin
)
SELECT *,
    (recent_mean - earlier_mean)
        / nullif((SELECT stddev_pop(rating) FROM usable) * sqrt(1 / n_earlier + 1 / n_recent), 0) AS z_score
FROM earlier JOIN recent USING (asin)
