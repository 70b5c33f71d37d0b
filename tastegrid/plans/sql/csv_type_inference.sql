WITH headers(source, names) AS (
    VALUES ('ratings', ['user_id', 'product_id', 'rating']),
        ('products', ['product_id', 'product_name']),
        ('cleaned_ratings', ['user_id', 'asin', 'rating'])
),
records AS (
    SELECT 'ratings' AS source, [user_id::TEXT, product_id::TEXT, rating::TEXT] AS texts FROM ratings
    UNION ALL SELECT 'products', [product_id::TEXT, product_name] FROM products
    UNION ALL SELECT 'cleaned_ratings', [user_id, asin, rating] FROM cleaned_ratings
),
fields AS (
    SELECT source, generate_subscripts(texts, 1) AS column_no, unnest(texts) AS field FROM records
),
widths AS (
    SELECT source, column_no, CASE
        WHEN coalesce(field, '') = '' THEN 0
        WHEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS INT) IS NOT NULL THEN 1
        WHEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?') THEN 3
        ELSE 4 END AS width
    FROM fields
)
SELECT source, column_no::INT AS column_no, column_name,
    ['string', 'int', 'bigint', 'double', 'string'][coalesce(max(width), 0) + 1] AS inferred_type,
    count(*) FILTER (width > 0) AS n_values, count(*) FILTER (width = 0) AS n_empty, count(*) FILTER (width = 4) AS n_text
FROM (SELECT source, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
LEFT JOIN widths USING (source, column_no)
GROUP BY ALL
