WITH fields AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r\z', '') AS line,
        [regexp_replace(field, '(?s)\A"(.*)"\z', '\1') FOR field IN string_split(line, ',')] AS fields
    FROM rating_lines
),
judged AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN len(fields) <> 3
            OR NOT regexp_full_match(fields[1], '(-?[0-9]{1,18})?')
            OR NOT regexp_full_match(fields[2], '(-?[0-9]{1,18})?')
            OR NOT regexp_full_match(fields[3], '(-?[0-9]+([.][0-9]+)?)?') THEN 'malformed'
        WHEN list_contains(fields, '') THEN 'incomplete'
        ELSE 'ok' END AS status
    FROM fields
    WHERE line_no > 1
)
SELECT file_name, line_no, status,
    CASE WHEN status = 'ok' THEN TRY_CAST(fields[1] AS BIGINT) END AS user_id,
    CASE WHEN status = 'ok' THEN TRY_CAST(fields[2] AS BIGINT) END AS product_id,
    CASE WHEN status = 'ok' THEN TRY_CAST(fields[3] AS DOUBLE) END AS rating
FROM judged
