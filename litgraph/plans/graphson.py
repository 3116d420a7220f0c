"""Jobs over a GraphSON export: parse, flatten, audit, repair and load.

Every job parses the export lines once (into VARIANT), keeps one standing
document per vertex id and works on flat edge rows from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graphson as gs
from ..session import Keeper, fresh_dir, stager
from ..sources.tables import graphson_lines


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return gs.classify_lines(graphson_lines(spark, data_dir))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return gs.standing_documents(classified(spark, data_dir))


def docs_and_edges(spark, data_dir):
    return _docs_and_edges(graphson_lines(spark, data_dir), "file", "line")


def _docs_and_edges(lines, *without):
    """Documents and their edges; ``without`` names source columns that are not needed."""
    d = gs.standing_documents(gs.classify_lines(lines).drop(*without), lines.count())
    return d, gs.document_edges(d)


def diagnose(lines: DataFrame) -> DataFrame:
    """Integrity report of any export lines, such as those of ``graphson_folder``."""
    return gs.diagnose(*_docs_and_edges(lines, "file", "line"))


def parse_graphson_lines(spark, data_dir):
    """One typed row per vertex id with edge-list and property counts."""
    return gs.document_summary(documents(spark, data_dir))


def corrupt_graphson_lines(spark, data_dir):
    """Export lines that are not usable vertex documents, with the reason."""
    return gs.corrupt_lines(classified(spark, data_dir))


def graphson_edges(spark, data_dir):
    """Flat edge rows: in-edges of articles, out-edges of other vertices."""
    _, e = docs_and_edges(spark, data_dir)
    return e.select("side", "vertex_id", "edge_label", "position", "edge_id", "src", "dst",
                    "weight")


def articles_without_authors(spark, data_dir):
    """Article vertices that no author's wrote edge points at."""
    return gs.articles_without(*docs_and_edges(spark, data_dir), "author", "wrote")


def dangling_wrote_targets(spark, data_dir):
    """Targets of authors' wrote edges that are not article vertices."""
    return gs.dangling_wrote_targets(*docs_and_edges(spark, data_dir))


def articles_without_keywords(spark, data_dir):
    """Article vertices that no keyword's present_in edge points at."""
    return gs.articles_without(*docs_and_edges(spark, data_dir), "keyword", "present_in")


def dangling_present_in_targets(spark, data_dir):
    """Targets of keywords' present_in edges that are not article vertices."""
    return gs.dangling_present_in_targets(*docs_and_edges(spark, data_dir))


def keywords_with_dangling_edges(spark, data_dir):
    """Keywords with at least one present_in edge to a missing article."""
    return gs.keywords_with_dangling_edges(*docs_and_edges(spark, data_dir))


def authors_without_articles(spark, data_dir):
    """Authors none of whose wrote edges reaches an existing article."""
    return gs.authors_without_articles(*docs_and_edges(spark, data_dir))


def diagnose_graphson(spark, data_dir):
    """Integrity report: broken and missing edge counts, keyword total."""
    return diagnose(graphson_lines(spark, data_dir))


def prune_dangling_keywords(spark, data_dir):
    """Vertex-mode repair: keywords with a dangling edge removed whole."""
    d, e = docs_and_edges(spark, data_dir)
    kept = gs.prune_keywords(d, e)
    return gs.document_summary(kept).select("id", "label", "n_out_edges", "n_in_edges")


def prune_dangling_edges(spark, data_dir):
    """Edge-mode repair: every vertex kept, entries to absent vertices removed.

    The repaired documents are written as JSON lines; the summary is read
    back from the same run's result.
    """
    keep = Keeper()
    summary, text = gs.prune_edges(keep(documents(spark, data_dir)))
    path = fresh_dir(spark, "pruned_edges")
    text.select("document").write.mode("overwrite").text(f"{path}/graphson")
    summary.write.mode("overwrite").parquet(f"{path}/summary")
    keep.release()
    return spark.read.schema(summary.schema).parquet(f"{path}/summary")


LABEL_ORDER = {"article": 0, "author": 1, "keyword": 2}


def repair(lines: DataFrame, path: str) -> DataFrame:
    """Write the lines without keywords that point at missing articles.

    Kept lines go to ``path``/graphson unchanged, articles first, then
    authors, then the remaining keywords.  Returns the ids and labels kept.
    """
    d, e = _docs_and_edges(lines)
    order = (F.when(F.col("label") == "article", 0).when(F.col("label") == "author", 1)
             .otherwise(2))
    kept = stager(lines.sparkSession, path)(gs.prune_keywords(d, e).select(
        "id", "label", order.alias("_o"), "line_id", "line"), "kept")
    (kept.orderBy("_o", "line_id").select("line")
     .write.mode("overwrite").text(f"{path}/graphson"))
    return kept.select("id", "label")


def repair_graphson(spark, data_dir):
    """Drop keywords pointing at missing articles and write the export back."""
    return repair(graphson_lines(spark, data_dir), fresh_dir(spark, "repaired"))


def schema_violations(spark, data_dir):
    """Labels, edge labels, property names and values outside the schema."""
    return gs.schema_violations(*docs_and_edges(spark, data_dir))


def duplicate_vertex_keys(spark, data_dir):
    """Breaches of unique keyword (keyword, tag) and article id triples."""
    return gs.duplicate_keys(documents(spark, data_dir))


def edge_mirror_mismatches(spark, data_dir):
    """Edges stored on one side only."""
    return gs.mirror_mismatches(*docs_and_edges(spark, data_dir))


def load(lines: DataFrame, path: str) -> DataFrame:
    """Bulk-load export lines into typed vertex and edge tables below ``path``.

    Writes articles, authors and keywords (typed columns), wrote and
    present_in (integer weights, from the out-edges), the quarantined lines,
    the schema violations and the edges stored at one end only; returns the
    vertex rows.
    """
    spark = lines.sparkSession
    keep = Keeper()
    c = keep(gs.classify_lines(lines))
    d = keep(gs.standing_documents(c))
    e = gs.document_edges(d)
    v = gs.loaded_vertices(d)
    cols = {"article": ["id", "pmid", "pmc", "doi", "full_title", "publication_year"],
            "author": ["id", "first_name", "sur_name", "affiliations"],
            "keyword": ["id", "keyword", "tag"]}
    v.write.mode("overwrite").parquet(f"{path}/vertices")
    stored = spark.read.schema(v.schema).parquet(f"{path}/vertices")
    for label, cs in cols.items():
        (stored.where(F.col("label") == label).select(*cs)
         .write.mode("overwrite").parquet(f"{path}/{label}s"))
    edges = gs.loaded_edges(e)
    for label in ("wrote", "present_in"):
        (edges.where(F.col("edge_label") == label).drop("edge_label")
         .write.mode("overwrite").parquet(f"{path}/{label}"))
    gs.corrupt_lines(c).write.mode("overwrite").parquet(f"{path}/quarantine")
    gs.schema_violations(d, e).write.mode("overwrite").parquet(f"{path}/violations")
    gs.mirror_mismatches(d, e).write.mode("overwrite").parquet(f"{path}/one_sided_edges")
    keep.release()
    return stored


def load_graphson(spark, data_dir):
    """Bulk-load the export into typed vertex and edge tables."""
    return load(graphson_lines(spark, data_dir), fresh_dir(spark, "loaded"))
