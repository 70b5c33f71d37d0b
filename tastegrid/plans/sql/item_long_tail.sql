WITH pairs AS (
    SELECT DISTINCT user_id, asin FROM cleaned_ratings WHERE user_id IS NOT NULL AND asin IS NOT NULL
),
audiences AS (
    SELECT asin, count(*) AS n_users FROM pairs GROUP BY asin
)
SELECT asin, n_users, row_number() OVER ranking AS pos,
    sum(n_users) OVER ranking / sum(n_users) OVER () AS cumulative_share
FROM audiences
WINDOW ranking AS (ORDER BY n_users DESC, asin)
