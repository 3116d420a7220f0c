"""Network and approximate-statistics jobs over the authorship and keyword data."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..operators import approx
from ..operators import keywords as kw
from ..operators import network as net
from ..operators import records as rec
from ..schema import ARTICLE_KEY
from .keywords import counts
from .records import standing
from .sqltext import AUTHORSHIP, STANDING


def _rows(spark, data_dir):
    return rec.authorship_rows(standing(spark, data_dir))


def coauthor_pairs(spark, data_dir):
    """Pairs of authors who wrote together, with the number of shared articles."""
    return net.coauthor_pairs(_rows(spark, data_dir))


COAUTHOR_PAIRS_SQL = f"""
with {STANDING}, {AUTHORSHIP}
, au as (select distinct sur_name, first_name, pmc, pmid, doi from authorship
         where not (first_name = '' and sur_name = ''))
select a.sur_name as sur_name_a, a.first_name as first_name_a,
       b.sur_name as sur_name_b, b.first_name as first_name_b, count(*) as n_articles
from au a join au b using (pmc, pmid, doi)
where a.sur_name < b.sur_name or (a.sur_name = b.sur_name and a.first_name < b.first_name)
group by all"""


def coauthor_components(spark, data_dir):
    """Authors grouped into connected co-authorship communities."""
    return net.coauthor_components(_rows(spark, data_dir))


def author_influence_rank(spark, data_dir):
    """PageRank centrality of authors in the co-authorship network."""
    return net.influence_rank(_rows(spark, data_dir))


def approx_distinct_authors_per_year(spark, data_dir):
    """Approximate distinct authors per publication year."""
    std = standing(spark, data_dir)
    years = std.select(*ARTICLE_KEY, "publication_year")
    rows = (rec.authorship_rows(std)
            .where(~((F.col("first_name") == "") & (F.col("sur_name") == ""))))
    return approx.approx_distinct_per_group(rows.join(years, ARTICLE_KEY), "publication_year",
                                            ["first_name", "sur_name"])


def approx_author_degree_quantiles(spark, data_dir):
    """Approximate quantiles of authorships per author, to size skew."""
    rows = (_rows(spark, data_dir)
            .where(~((F.col("first_name") == "") & (F.col("sur_name") == ""))))
    deg = rows.groupBy("first_name", "sur_name").agg(F.count(F.lit(1)).alias("degree"))
    return approx.approx_quantiles(deg, "degree", [0.5, 0.9, 0.99, 0.999])


def approx_top_keywords(spark, data_dir):
    """Keywords making up at least 1% of all content-token occurrences."""
    c = counts(spark, data_dir).where(~kw.is_placeholder_keyword())
    return approx.heavy_hitters(c, ["keyword", "tag"], "count")
