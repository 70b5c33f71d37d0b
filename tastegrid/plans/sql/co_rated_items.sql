WITH pairs AS (
    SELECT DISTINCT user_id, asin FROM cleaned_ratings WHERE user_id IS NOT NULL AND asin IS NOT NULL
),
audiences AS (
    SELECT asin, count(*) AS n_users FROM pairs GROUP BY asin
),
shared AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS n_shared
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.asin <> b.asin
    GROUP BY ALL
),
neighbors AS (
    SELECT s.*, n_shared / (a.n_users + b.n_users - n_shared) AS similarity,
        (row_number() OVER (PARTITION BY s.asin ORDER BY similarity DESC, other_asin))::INT AS pos
    FROM shared s JOIN audiences a ON a.asin = s.asin JOIN audiences b ON b.asin = s.other_asin
    QUALIFY pos <= 10
)
SELECT asin, pos, other_asin, n_shared, similarity
FROM neighbors
