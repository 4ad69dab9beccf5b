"""DuckDB SQL that states what some of the queries return; the tests compare them with it."""

DOCUMENT_COPIES_SQL = r"""
with contents as (
    select doc_id, length(coalesce(text, '')) as n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
), grouped as (
    select doc_id, content,
        first_value(doc_id) over (partition by content order by n_chars desc, doc_id) as keep_id,
        count(*) over (partition by content) as group_size
    from contents
)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, sha256(content) as text_sha256 from grouped
"""

DOCUMENT_FILTER_AUDIT_SQL = r"""
with texts as (
    select doc_id, coalesce(lang, '') as part, coalesce(text, '') as text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), failed as (
    select part, coalesce(quality = 1, false) as good, coalesce(toxic = 1, false) as toxic,
        len(words) < 200 as a,
        100 * len(list_distinct(words)) < 50 * len(words) as b,
        100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text) as c,
        regexp_matches(text, '[#$%&*|]') as d,
        doc_id > min(doc_id) over (partition by text) as e
    from texts left join labels using (doc_id)
), kinds as (
    select part, good, toxic, a, b, c, d, e, count(*) as n from failed group by all
), letters as (
    select unnest(['A', 'B', 'C', 'D', 'E']) as l
), orders as (
    select v.l || w.l || x.l || y.l || z.l as filter_order
    from letters v, letters w, letters x, letters y, letters z
    where len(list_distinct([v.l, w.l, x.l, y.l, z.l])) = 5
), outcomes as (
    select part, good, toxic, n, filter_order, step, a::int + b::int + c::int + d::int + e::int as n_failed,
        case substr(filter_order, step::int, 1) when 'A' then a when 'B' then b when 'C' then c when 'D' then d else e end as fails,
        least(if(a, instr(filter_order, 'A'), 6), if(b, instr(filter_order, 'B'), 6), if(c, instr(filter_order, 'C'), 6),
              if(d, instr(filter_order, 'D'), 6), if(e, instr(filter_order, 'E'), 6)) as removed_at
    from kinds, orders, range(1, 6) steps(step)
), figures as (
    select part, filter_order, step,
        coalesce(sum(n) filter (where removed_at > step), 0) as kept,
        coalesce(sum(n) filter (where removed_at = step), 0) as removed,
        coalesce(sum(n) filter (where fails and removed_at < step), 0) as redundant,
        coalesce(sum(n) filter (where fails and n_failed = 1), 0) as unique_fails,
        coalesce(sum(n) filter (where removed_at = step and good), 0) as good_lost,
        coalesce(sum(n) filter (where removed_at = step and toxic), 0) as toxic_lost
    from outcomes group by part, filter_order, step
)
select *, sum(removed) over (partition by part, substr(filter_order, step::int, 1)) as shapley from figures
"""
