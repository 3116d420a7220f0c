"""Jobs over the JSON authorship edge list and the authorship store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import authorship as au
from ..operators import records as rec
from ..functions import ids
from ..schema import ARTICLE_KEY
from ..session import fresh_dir
from ..sources.tables import authorship_json
from .records import standing
from .sqltext import AUTHORSHIP, STANDING, trimmed


def typed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    c = au.classify(authorship_json(spark, data_dir))
    return au.typed_rows(c), au.quarantine(c)


def parse_authorship_json(spark, data_dir):
    """Typed rows of the JSON authorship lines; bad lines are quarantined."""
    rows, bad = typed(spark, data_dir)
    path = fresh_dir(spark, "authorship_json")
    bad.write.mode("overwrite").parquet(f"{path}/quarantine")
    return rows


def _json_text(field: str) -> str:
    return trimmed(f"json_extract_string(j, '$.{field}')")


_PRIORITY = """case when json_type(j, '$.priority') in ('BIGINT', 'UBIGINT')
                    then try_cast(json_extract(j, '$.priority') as integer)
               when json_type(j, '$.priority') = 'VARCHAR'
                    and regexp_full_match(json_extract_string(j, '$.priority'), '[0-9]+')
                    then try_cast(json_extract_string(j, '$.priority') as integer) end"""

PARSED_JSON = f"""
parsed as (
  select line_id, batch,
         {_json_text("sur_name")} as sur_name, {_json_text("first_name")} as first_name,
         {_json_text("affiliation")} as affiliation, {_PRIORITY} as priority,
         {_json_text("pmid")} as pmid, {_json_text("pmc")} as pmc, {_json_text("doi")} as doi,
         {_json_text("full_title")} as full_title,
         {_json_text("publication_year")} as publication_year
  from (select line_id, batch, json as j from authorship_json
        where json_valid(json) and json_type(json) = 'OBJECT'
          and regexp_matches({trimmed("json")}, '^[{{].*[}}]$'))),
positions as (
  select * from (
    select *, row_number() over (partition by pmc, pmid, doi, priority
                                 order by line_id) as rn
    from parsed where not (pmc = '' and pmid = '' and doi = ''))
  where rn = 1)"""

PARSE_AUTHORSHIP_JSON_SQL = f"""
with {PARSED_JSON}
select line_id, batch, sur_name, first_name, affiliation, priority, pmid, pmc, doi,
       full_title, publication_year from parsed"""


def load_authorship_json(spark, data_dir):
    """The JSON edge list as a stored wrote-edge table by article and position."""
    rows, bad = typed(spark, data_dir)
    path = fresh_dir(spark, "authorship_load")
    bad.write.mode("overwrite").parquet(f"{path}/quarantine")
    pos = au.wrote_positions(rows)
    pos.write.mode("overwrite").parquet(f"{path}/wrote")
    return spark.read.schema(pos.schema).parquet(f"{path}/wrote")


LOAD_AUTHORSHIP_JSON_SQL = f"""
with {PARSED_JSON}
select pmc, pmid, doi, first_name, sur_name, affiliation, priority from positions"""


def authorship_entries(spark, data_dir) -> DataFrame:
    """Author entries keyed by name and affiliation; authorless articles skipped."""
    rows = rec.authorship_rows(standing(spark, data_dir), keep_flag=True)
    return rows.where(~F.col("is_placeholder")).select(
        *ARTICLE_KEY, "first_name", "sur_name", "affiliation", "priority")


def build_authorship_graph(spark, data_dir):
    """Articles and wrote edges only, authors keyed by name and affiliation.

    Stores article vertices, author vertices (with their affiliation) and the
    wrote edge table; returns one row per author entry.
    """
    entries = authorship_entries(spark, data_dir)
    path = fresh_dir(spark, "authorship_graph")
    entries.write.mode("overwrite").parquet(f"{path}/entries")
    stored = spark.read.schema(entries.schema).parquet(f"{path}/entries")
    (stored.select(*ARTICLE_KEY).distinct().select(ids.article_id().alias("id"), *ARTICLE_KEY)
     .write.mode("overwrite").parquet(f"{path}/articles"))
    (stored.select(*au.AUTHOR3).distinct()
     .select(ids.vertex_id("author", *au.AUTHOR3).alias("id"), *au.AUTHOR3)
     .write.mode("overwrite").parquet(f"{path}/authors"))
    (stored.select(ids.vertex_id("author", *au.AUTHOR3).alias("src"),
                   ids.article_id().alias("dst"), "priority")
     .write.mode("overwrite").parquet(f"{path}/wrote"))
    return stored.select(*ARTICLE_KEY, "first_name", "sur_name", "affiliation", "priority")


BUILD_AUTHORSHIP_GRAPH_SQL = f"""
with {STANDING}, {AUTHORSHIP}
select pmc, pmid, doi, first_name, sur_name, affiliation, priority
from authorship where not is_placeholder"""

INGEST_AUTHORSHIP_STORE_SQL = BUILD_AUTHORSHIP_GRAPH_SQL


def ingest_authorship_store(spark, data_dir):
    """Ingest the authorship entries into an empty store twice (a rerun).

    Returns the stored wrote edges with natural keys, which must be exactly
    the entries, each once.
    """
    root = fresh_dir(spark, "authorship_store")
    entries = authorship_entries(spark, data_dir)
    au.ingest(spark, root, entries)
    au.ingest(spark, root, entries)
    return au.stored_edges(spark, root)


def stream_author_counts_batch(spark, data_dir):
    """Per-author article counts from the loaded JSON edge list."""
    rows, _ = typed(spark, data_dir)
    return au.author_counts(au.wrote_positions(rows))


STREAM_AUTHOR_COUNTS_BATCH_SQL = f"""
with {PARSED_JSON}
select first_name, sur_name, count(distinct (pmc, pmid, doi)) as n_articles,
       count(distinct (pmc, pmid, doi)) filter (where priority = 1) as n_first
from positions group by first_name, sur_name"""
