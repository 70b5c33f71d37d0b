with split as (
    select doc_id, string_split(coalesce(text, ''), chr(10)) as lines from documents
), lines as (
    select doc_id, unnest(lines) as line, generate_subscripts(lines, 1) as place from split
), keyed as (
    select *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as line_key
    from lines
), frequent as (
    select line_key, max(doc_id) as keeper from keyed where length(line_key) >= 40
    group by line_key having count(distinct doc_id) >= 5
), judged as (
    select doc_id, line, place, coalesce(doc_id != keeper, false) as is_dropped
    from keyed left join frequent using (line_key)
)
select doc_id, count(*) as n_lines, count(*) filter (is_dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place) filter (not is_dropped), '')) as kept_sha256
from judged group by doc_id
