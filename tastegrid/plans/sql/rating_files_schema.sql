WITH fields AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r\z', '') AS line,
        [regexp_replace(field, '(?s)\A"(.*)"\z', '\1') FOR field IN string_split(line, ',')] AS fields
    FROM rating_lines
),
cells AS (
    SELECT file_name, column_no, CASE WHEN line_no > 1 AND len(fields) = 3 THEN fields[column_no] END AS cell
    FROM (SELECT *, unnest([1, 2, 3]) AS column_no FROM fields)
),
counts AS (
    SELECT file_name, column_no,
        count(*) FILTER (cell <> '') AS n_values,
        count(*) FILTER (cell = '') AS n_empty,
        count(TRY_CAST(cell AS INT)) FILTER (regexp_full_match(cell, '-?[0-9]+')) AS n_int,
        count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, '-?[0-9]+')) AS n_bigint,
        count(*) FILTER (regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) AS n_double
    FROM cells
    GROUP BY ALL
)
SELECT file_name, column_no,
    CASE n_values WHEN 0 THEN 'string' WHEN n_int THEN 'int' WHEN n_bigint THEN 'bigint' WHEN n_double THEN 'double'
        ELSE 'string' END AS inferred_type,
    n_values, n_empty
FROM counts
