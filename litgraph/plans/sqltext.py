"""Shared pieces of the DuckDB SQL that states what the record jobs return.

The SQL is a second, independent statement of each job's result; the tests
run it in DuckDB over the same Parquet tables and compare.  The fragments
below are the common table expressions most statements start from.
"""

from ..functions.text import TOKEN_PATTERN, TRIM_PATTERN


def trimmed(x: str) -> str:
    """DuckDB expression: ``x`` trimmed of Unicode white space, null -> ''."""
    return f"coalesce(regexp_replace({x}, '{TRIM_PATTERN}', '', 'g'), '')"


STANDING = f"""
cleaned as (
  select source_key,
         {trimmed('pmc')} as pmc, {trimmed('pmid')} as pmid, {trimmed('doi')} as doi,
         {trimmed('full_title')} as full_title,
         {trimmed('publication_year')} as publication_year,
         coalesce(abstract, '') as abstract, authors, affiliations
  from article_records),
standing as (
  select * exclude (rn) from (
    select *, row_number() over (partition by pmc, pmid, doi order by source_key desc) as rn
    from cleaned where not (pmc = '' and pmid = '' and doi = ''))
  where rn = 1)"""

AUTHORSHIP = f"""
entries as (
  select pmc, pmid, doi, affiliations,
         unnest(authors) as a, unnest(generate_series(1, len(authors))) as priority
  from standing where len(authors) > 0),
authorship as (
  select pmc, pmid, doi, cast(priority as integer) as priority,
         case when a.given_names is null or len(a.given_names) = 0
                   or len(list_filter(a.given_names, lambda g: g is null)) > 0 then ''
              else array_to_string(list_transform(a.given_names,
                                   lambda g: {trimmed('g')}), ' ') end as first_name,
         {trimmed('a.sur_name')} as sur_name,
         {trimmed("list_filter(affiliations, lambda f: f.aff_id = a.aff_ref)[1].aff_text")}
           as affiliation,
         false as is_placeholder
  from entries
  union all
  select pmc, pmid, doi, 1, '', '', '', true
  from standing where authors is null or len(authors) = 0)"""

TOKENS = f"""
tok_lists as (
  select pmc, pmid, doi, regexp_extract_all(abstract, '{TOKEN_PATTERN}') as toks
  from standing),
tokens as (
  select pmc, pmid, doi, cast(p - 1 as integer) as position, toks[p] as token,
         not regexp_matches(toks[p], '^[\\p{{L}}\\p{{N}}]') as is_punct
  from (select *, unnest(generate_series(1, len(toks))) as p from tok_lists
        where len(toks) > 0))"""

TAGGED = """
tagged as (
  select t.pmc, t.pmid, t.doi, t.position, t.token, t.is_punct,
         case when t.is_punct then t.token when l.word is not null then l.tag
              when regexp_matches(t.token, '^\\p{N}+$') then 'CD' else 'NN' end as tag,
         case when t.is_punct then 'PUNCT' when l.word is not null then l.pos
              when regexp_matches(t.token, '^\\p{N}+$') then 'NUM' else 'NOUN' end as pos,
         case when t.is_punct then false else coalesce(l.is_stop, false) end as is_stop
  from tokens t left join tag_lexicon l
    on not t.is_punct and lower(t.token) = l.word)"""

KEYWORD_COUNTS = """
content as (
  select pmc, pmid, doi, position, token, tag from tagged
  where not is_punct and not is_stop),
kw_counts as (
  select pmc, pmid, doi, token as keyword, tag, cast(count(*) as integer) as count
  from content group by pmc, pmid, doi, token, tag
  union all
  select s.pmc, s.pmid, s.doi, '', '', 0 from standing s
  where not exists (select 1 from content c
                    where c.pmc = s.pmc and c.pmid = s.pmid and c.doi = s.doi))"""


def key_hash(*parts: str) -> str:
    """DuckDB expression: the md5 of the length-prefixed parts (see functions.ids)."""
    pieces = " || ".join(f"cast(length(cast({p} as varchar)) as varchar) || ':' || "
                         f"cast({p} as varchar)" for p in parts)
    return f"md5({pieces})"


def vertex_id(prefix: str, *parts: str) -> str:
    return f"'{prefix}' || {key_hash(*parts)}"


def edge_id(label: str, *parts: str) -> str:
    return f"'e-' || {key_hash(repr(label), *parts)}"
