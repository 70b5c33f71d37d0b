WITH usable AS (
    SELECT user_id, asin, TRY_CAST(rating AS DOUBLE) AS rating
    FROM cleaned_ratings
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *')
),
shares AS (
    SELECT * FROM (VALUES (80, 'cccd'), (90, 'e667'), (100, 'g')) t(train_percent, threshold)
),
split AS (
    SELECT *, md5(user_id || ':' || asin || ':42') < threshold AS trains FROM shares LEFT JOIN usable ON true
),
judged AS (
    SELECT train_percent, trains,
        bool_or(trains) OVER (PARTITION BY train_percent, user_id) AS warm_user,
        bool_or(trains) OVER (PARTITION BY train_percent, asin) AS warm_item
    FROM split
),
counts AS (
    SELECT train_percent,
        count(*) FILTER (trains) AS n_train,
        count(*) FILTER (NOT trains) AS n_test,
        count(*) FILTER (NOT trains AND warm_user AND warm_item) AS n_warm,
        count(*) FILTER (NOT warm_user AND warm_item) AS n_cold_user,
        count(*) FILTER (warm_user AND NOT warm_item) AS n_cold_item,
        count(*) FILTER (NOT warm_user AND NOT warm_item) AS n_cold_both
    FROM judged
    GROUP BY train_percent
)
SELECT *, CASE WHEN n_warm > 0 THEN 'test' ELSE 'train' END AS evaluated_on,
    CASE WHEN n_warm > 0 THEN n_warm ELSE n_train END AS n_evaluated
FROM counts
