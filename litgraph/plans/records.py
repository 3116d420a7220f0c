"""Jobs over parsed article records: articles, authorships and authors.

Each job has the form ``job(spark, data_dir)``: it reads the tables it needs
from ``data_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results in DuckDB SQL over the input tables; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import records as ops
from ..sources.tables import article_records
from ..functions.text import TRIM_PATTERN, WHITE_SPACE
from .sqltext import AUTHORSHIP, STANDING, trimmed


def standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned record per id triple (greatest source_key stands)."""
    return ops.standing_records(article_records(spark, data_dir))


def authorship(spark: SparkSession, data_dir: str, keep_flag=False) -> DataFrame:
    return ops.authorship_rows(standing(spark, data_dir), keep_flag=keep_flag)


def article_vertices(spark, data_dir):
    """Article vertices: one per id triple with the five article fields."""
    return ops.article_vertices(standing(spark, data_dir))


ARTICLE_VERTICES_SQL = f"""
with {STANDING}
select pmc, pmid, doi, full_title, publication_year, source_key from standing"""


def article_id_conflicts(spark, data_dir):
    """Id triples held by more than one record, and whether titles differ."""
    return ops.article_id_conflicts(article_records(spark, data_dir))


ARTICLE_ID_CONFLICTS_SQL = f"""
with {STANDING}
select pmc, pmid, doi, count(*) as n_records, count(distinct full_title) as n_titles,
       list_sort(list(source_key)) as source_keys
from cleaned group by pmc, pmid, doi having count(*) > 1"""


def authorship_rows(spark, data_dir):
    """One row per author entry, with resolved affiliation and priority."""
    return authorship(spark, data_dir)


AUTHORSHIP_ROWS_SQL = f"""
with {STANDING}, {AUTHORSHIP}
select pmc, pmid, doi, priority, first_name, sur_name, affiliation from authorship"""


def author_vertices(spark, data_dir):
    """Authors keyed by name, with the affiliation of every authorship."""
    return ops.author_vertices(authorship(spark, data_dir))


AUTHOR_VERTICES_SQL = f"""
with {STANDING}, {AUTHORSHIP}
select first_name, sur_name, list_sort(list(affiliation)) as affiliations,
       count(*) as n_authorships
from authorship group by first_name, sur_name"""


def distinct_author_affiliations(spark, data_dir):
    """Authors keyed by surname, first name and affiliation together."""
    return ops.distinct_author_affiliations(authorship(spark, data_dir, True))


DISTINCT_AUTHOR_AFFILIATIONS_SQL = f"""
with {STANDING}, {AUTHORSHIP}
select sur_name, first_name, affiliation, count(*) as n_articles
from (select distinct sur_name, first_name, affiliation, pmc, pmid, doi
      from authorship where not is_placeholder)
group by sur_name, first_name, affiliation"""


def unresolved_affiliations(spark, data_dir):
    """Author entries whose affiliation reference is missing or dangling."""
    return ops.unresolved_affiliations(standing(spark, data_dir))


UNRESOLVED_AFFILIATIONS_SQL = f"""
with {STANDING}, {AUTHORSHIP}
select * from (
  select pmc, pmid, doi, cast(priority as integer) as priority,
         {trimmed('a.sur_name')} as sur_name,
         regexp_replace(a.aff_ref, '{TRIM_PATTERN}', '', 'g') as aff_ref,
         case when a.aff_ref is null then 'missing'
              when coalesce(len(list_filter(affiliations,
                   lambda f: f.aff_id = a.aff_ref)), 0) = 0 then 'dangling'
         end as problem
  from entries)
where problem is not null"""


def author_article_counts(spark, data_dir):
    """Per author: articles written, and articles written as first author."""
    return ops.author_article_counts(authorship(spark, data_dir))


AUTHOR_ARTICLE_COUNTS_SQL = f"""
with {STANDING}, {AUTHORSHIP}
select first_name, sur_name, count(distinct (pmc, pmid, doi)) as n_articles,
       count(distinct (pmc, pmid, doi)) filter (where priority = 1) as n_first
from authorship group by first_name, sur_name"""


def article_author_lists(spark, data_dir):
    """Per article, its authors in priority order."""
    return ops.article_author_lists(authorship(spark, data_dir))


ARTICLE_AUTHOR_LISTS_SQL = f"""
with {STANDING}, {AUTHORSHIP}
select pmc, pmid, doi,
       list({{'priority': priority, 'first_name': first_name, 'sur_name': sur_name}}
            order by priority) as authors,
       cast(count(*) as integer) as n_authors
from authorship group by pmc, pmid, doi"""


def author_adjacency(spark, data_dir):
    """Per author, the sorted list of (article, priority) it wrote."""
    return ops.author_adjacency(authorship(spark, data_dir))


AUTHOR_ADJACENCY_SQL = f"""
with {STANDING}, {AUTHORSHIP}
select first_name, sur_name,
       list({{'pmc': pmc, 'pmid': pmid, 'doi': doi, 'priority': priority}}
            order by pmc, pmid, doi, priority) as articles,
       count(*) as degree
from authorship group by first_name, sur_name"""


def dense_article_index(spark, data_dir):
    """Gap-free 0-based index of the articles in (pmc, pmid, doi) order."""
    arts = ops.article_vertices(standing(spark, data_dir)).select(
        "pmc", "pmid", "doi", "full_title")
    return ops.dense_index(arts, ["pmc", "pmid", "doi"])


DENSE_ARTICLE_INDEX_SQL = f"""
with {STANDING}
select pmc, pmid, doi, full_title,
       row_number() over (order by pmc, pmid, doi) - 1 as index
from standing"""


def author_name_variants(spark, data_dir):
    """Author names that differ only by accents, case, hyphens, periods or spaces."""
    return ops.author_name_variants(authorship(spark, data_dir))


def _folded(x: str) -> str:
    return (f"regexp_replace(lower(strip_accents({x})), "
            f"'[-''’.{WHITE_SPACE}]', '', 'g')")


AUTHOR_NAME_VARIANTS_SQL = f"""
with {STANDING}, {AUTHORSHIP}
, per_name as (select sur_name, first_name, count(*) as n_authorships,
                      {_folded("sur_name")} as norm_sur_name,
                      {_folded("first_name")} as norm_first_name
               from authorship where not (first_name = '' and sur_name = '')
               group by sur_name, first_name)
select norm_sur_name, norm_first_name, count(*) as n_variants,
       list({{'sur_name': sur_name, 'first_name': first_name,
              'n_authorships': n_authorships}} order by sur_name, first_name, n_authorships)
         as variants
from per_name group by norm_sur_name, norm_first_name having count(*) > 1"""
