WITH typed AS (
    SELECT DISTINCT event_id, user_id, asin, received_at::DATE AS received_day,
        CASE WHEN regexp_full_match(rating, ' *-?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(rating AS DOUBLE) END AS rating
    FROM rating_feed
)
SELECT event_id, received_day, user_index, item_index, rating,
    CASE
        WHEN user_id IS NULL OR asin IS NULL OR rating IS NULL THEN 'invalid'
        WHEN user_index IS NULL OR item_index IS NULL THEN 'unmapped'
        ELSE 'ok' END AS status
FROM typed LEFT JOIN user_mapping USING (user_id) LEFT JOIN item_mapping USING (asin)
