WITH usable AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
),
pairs AS (
    SELECT count(DISTINCT rating) AS n_values FROM usable GROUP BY user_id, asin
)
SELECT (SELECT count(*) FROM cleaned_ratings) AS n_rows,
    count(*) AS n_usable,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT asin) AS n_items,
    (SELECT count(*) FROM pairs) AS n_pairs,
    (SELECT count(*) FROM pairs WHERE n_values > 1) AS n_conflicting_pairs,
    (SELECT count(*) FROM pairs) / nullif(count(DISTINCT user_id) * count(DISTINCT asin), 0) AS density,
    avg(rating) AS mean_rating,
    stddev_pop(rating) AS sd_rating,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM usable GROUP BY user_id)) AS max_user_rows,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM usable GROUP BY asin)) AS max_item_rows
FROM usable
