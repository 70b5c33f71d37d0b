WITH mapped AS (
    SELECT 'user' AS kind, user_id AS raw_id, user_index AS id_index FROM user_mapping
    UNION ALL
    SELECT 'item', asin, item_index FROM item_mapping
),
history_ids AS (
    SELECT 'user' AS kind, user_id AS raw_id FROM cleaned_ratings WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', asin FROM cleaned_ratings WHERE asin IS NOT NULL
),
unmapped AS (
    (SELECT * FROM history_ids
        UNION SELECT 'user', user_id FROM rating_feed WHERE user_id IS NOT NULL
        UNION SELECT 'item', asin FROM rating_feed WHERE asin IS NOT NULL)
    EXCEPT
    SELECT kind, raw_id FROM mapped
),
greatest_numbers AS (
    SELECT kind, max(id_index) AS greatest FROM mapped GROUP BY kind
)
SELECT *, false AS is_new FROM mapped
UNION ALL
SELECT kind, raw_id, coalesce(greatest, -1) + row_number() OVER (PARTITION BY kind ORDER BY raw_id), true
FROM unmapped LEFT JOIN greatest_numbers USING (kind)
