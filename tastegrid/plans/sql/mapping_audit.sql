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
counted AS (
    SELECT kind, raw_id, count(*) AS n FROM history_ids GROUP BY ALL
)
SELECT kind, raw_id, CASE WHEN id_index IS NULL THEN 'unmapped' ELSE 'unused' END AS problem, id_index,
    coalesce(n, 0) AS n_rows
FROM counted FULL JOIN mapped USING (kind, raw_id)
WHERE n IS NULL OR id_index IS NULL
