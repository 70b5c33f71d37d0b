with texts as (
    select true as is_item, item_id as id, text from benchmark
    union all
    select false, doc_id, text from documents
), split as (
    select is_item, id, row_number() over () as text_no,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
), item_windows as (
    select id as item_id, text_no, place as item_place, width, words[place:place + width - 1] as passage
    from (select *, least(len(words), 10) as width, unnest(range(1, greatest(len(words) - 8, 2))) as place
          from split where is_item and len(words) > 0)
), document_windows as (
    select id as doc_id, place, words[place:place + width - 1] as passage
    from (select *, unnest(range(1, len(words) - width + 2)) as place
          from split, (select distinct width from item_windows) where not is_item)
), occurrences as (
    -- Occurrences that follow each other in both texts form one match, and share a `run`.
    select doc_id, item_id, text_no, place, width, place - item_place as shift,
           place - row_number() over (partition by doc_id, text_no, place - item_place order by place) as run
    from document_windows join item_windows using (passage)
), matches as (
    select doc_id, item_id, min(place) as first, max(place + width) as stop
    from occurrences group by doc_id, item_id, text_no, shift, run
), hits as (
    select doc_id, list_unique(flatten(list(range(first, stop))))::bigint as n_hit, count(distinct item_id) as n_items,
           array_to_string(list_sort(list_distinct(list(item_id::varchar))), ',') as items,
           max(stop - first) as longest_match
    from matches group by doc_id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
       sha256(coalesce(items, '')) as items_sha256, hits.doc_id is not null as contaminated,
       coalesce(longest_match, 0) as longest_match
from split left join hits on id = hits.doc_id
where not is_item
