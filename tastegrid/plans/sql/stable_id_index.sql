WITH history_ids AS (
    SELECT 'user' AS kind, user_id AS raw_id FROM cleaned_ratings WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', asin FROM cleaned_ratings WHERE asin IS NOT NULL
)
SELECT kind, raw_id, row_number() OVER (PARTITION BY kind ORDER BY raw_id) - 1 AS id_index
FROM (SELECT DISTINCT * FROM history_ids)
