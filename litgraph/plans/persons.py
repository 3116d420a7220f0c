"""Jobs that tell authors of one name apart and give institutions their own vertices."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..functions.text import WORD_PATTERN
from ..operators import persons as ops
from ..operators.joins import attach
from ..session import fresh_dir, stager
from .records import authorship
from .sqltext import AUTHORSHIP, STANDING, key_hash


def disambiguate_authors(spark, data_dir):
    """Every authorship with the person behind the name, known by their least article."""
    return ops.disambiguate(authorship(spark, data_dir))


DISAMBIGUATE_AUTHORS_SQL = f"""
with recursive {STANDING}, {AUTHORSHIP},
named as (select distinct pmc, pmid, doi, first_name, sur_name, affiliation,
                 pmc || chr(1) || pmid || chr(1) || doi as article
          from authorship where not (first_name = '' and sur_name = '')),
mention as (select distinct article, pmc, pmid, doi, first_name, sur_name from named),
link as (
  select a.first_name, a.sur_name, a.article as a, b.article as b
  from named a join named b using (first_name, sur_name, affiliation) where affiliation <> ''
  union
  select a.first_name, a.sur_name, a.article, b.article
  from mention a join mention b using (first_name, sur_name)
  join mention c on c.article = a.article
  join mention d on d.article = b.article and d.first_name = c.first_name
                    and d.sur_name = c.sur_name
  where (c.first_name, c.sur_name) <> (a.first_name, a.sur_name)),
reached as (
  select first_name, sur_name, article as a, article as b from mention
  union
  select r.first_name, r.sur_name, r.a, l.b
  from reached r join link l on l.first_name = r.first_name and l.sur_name = r.sur_name
                                and l.a = r.b),
person as (
  select r.first_name, r.sur_name, r.a as article, min((m.pmc, m.pmid, m.doi)) as least,
         count(*) as n_articles
  from reached r join mention m on m.first_name = r.first_name and m.sur_name = r.sur_name
                                   and m.article = r.b
  group by all)
select pmc, pmid, doi, first_name, sur_name, least[1] as person_pmc, least[2] as person_pmid,
       least[3] as person_doi, n_articles
from mention join person using (article, first_name, sur_name)"""


def affiliation_vertices(spark, data_dir):
    """Store affiliations and their links with authors; return every link with its text."""
    vertices, edges = ops.affiliation_tables(authorship(spark, data_dir))
    stage = stager(spark, fresh_dir(spark, "affiliations"))
    vertices, edges = stage(vertices, "affiliations"), stage(edges, "affiliated")
    named = attach(edges.drop("id"), vertices.withColumnRenamed("id", "src"), ["src"], "n_authors")
    return named.select(F.col("src").alias("affiliation_id"), "affiliation", "first_name",
                        "sur_name", "n_articles")


AFFILIATION_VERTICES_SQL = f"""
with {STANDING}, {AUTHORSHIP},
named as (select *, array_to_string(regexp_extract_all(lower(affiliation), '{WORD_PATTERN}'), ' ')
                      as words
          from authorship),
spelling as (
  select words, affiliation from (
    select words, affiliation, row_number() over (
      partition by words order by count(*) desc, affiliation) as place
    from named where words <> '' group by words, affiliation) where place = 1)
select 'affiliation-' || {key_hash('words')} as affiliation_id, s.affiliation, first_name, sur_name,
       count(distinct (pmc, pmid, doi)) as n_articles
from named join spelling s using (words) group by all"""
