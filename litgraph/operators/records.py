"""Parsed article records -> articles, authorship rows and author tables.

An article is identified by its id triple (pmc, pmid, doi).  Text fields
are trimmed of Unicode white space and a missing value is '' rather than
null, because these fields are join keys: '' matches itself, null does not.
Records whose triple is all '' cannot be told apart and are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean, utrim
from ..schema import ARTICLE_KEY
from ..session import spread

TEXT_FIELDS = ["pmc", "pmid", "doi", "full_title", "publication_year"]


def no_identifier(df: DataFrame) -> Column:
    return (F.col("pmc") == "") & (F.col("pmid") == "") & (F.col("doi") == "")


def clean_records(records: DataFrame, key_col: str = "source_key") -> DataFrame:
    """Trim the five article fields, turn nulls into '' and name the key."""
    return records.select(
        F.col(key_col).alias("source_key"),
        *[clean(c).alias(c) for c in TEXT_FIELDS],
        F.coalesce(F.col("abstract"), F.lit("")).alias("abstract"),
        "authors",
        "affiliations",
    )


def records_without_identifier(records: DataFrame,
                               key_col: str = "source_key") -> DataFrame:
    """The records set aside because their id triple is all ''."""
    return clean_records(records, key_col).where(no_identifier(records))


def standing_records(records: DataFrame, key_col: str = "source_key") -> DataFrame:
    """One cleaned record per id triple: the one with the greatest key.

    The choice is an aggregation (``max_by`` the key), so each map task
    keeps only its best record per triple before the shuffle:
    a triple repeated by a third of all records still moves one row per task.
    """
    rec = spread(clean_records(records, key_col), ARTICLE_KEY)
    rec = rec.where(~no_identifier(rec))
    payload = [c for c in rec.columns if c not in ARTICLE_KEY]
    best = F.max_by(F.struct(*payload), "source_key")
    return (rec.groupBy(*ARTICLE_KEY).agg(best.alias("_r"))
            .select(*ARTICLE_KEY, "_r.*")
            .select("source_key", *TEXT_FIELDS, "abstract", "authors",
                    "affiliations"))


def article_vertices(standing: DataFrame) -> DataFrame:
    """pmc, pmid, doi, full_title, publication_year and the source key."""
    return standing.select(*TEXT_FIELDS, "source_key")


def article_id_conflicts(records: DataFrame) -> DataFrame:
    """Triples held by two or more records, with how their titles differ."""
    rec = clean_records(records)
    return (rec.groupBy(*ARTICLE_KEY)
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("full_title").alias("n_titles"),
                 F.array_sort(F.collect_list("source_key")).alias("source_keys"))
            .where(F.col("n_records") > 1))


def _placeholder_authors() -> Column:
    return F.array(F.struct(
        F.lit("").alias("sur_name"),
        F.array().cast("array<string>").alias("given_names"),
        F.lit(None).cast("string").alias("aff_ref"),
    ))


def first_name_of(given: Column) -> Column:
    """Given names joined by one space; '' if missing or holding a null."""
    bad = (given.isNull() | (F.size(given) == 0)
           | F.exists(given, lambda g: g.isNull()))
    return F.when(bad, F.lit("")).otherwise(
        F.array_join(F.transform(given, utrim), " "))


def resolved_affiliation(affiliations: Column, aff_ref: Column) -> Column:
    """Trimmed text of the first affiliation whose id equals the reference."""
    hit = F.get(F.filter(affiliations, lambda a: a["aff_id"] == aff_ref), 0)
    return F.coalesce(utrim(hit["aff_text"]), F.lit(""))


def author_entries(standing: DataFrame) -> DataFrame:
    """One row per author entry, with the entry itself and its priority.

    Articles without authors get one all-empty entry, flagged as the
    placeholder, so that inner joins downstream keep them.
    """
    has = F.coalesce(F.size("authors"), F.lit(0)) > 0
    return (standing
            .select(*ARTICLE_KEY, "affiliations",
                    (~has).alias("is_placeholder"),
                    F.posexplode(F.when(has, F.col("authors"))
                                 .otherwise(_placeholder_authors()))
                    .alias("pos", "a")))


def authorship_rows(standing: DataFrame, keep_flag: bool = False) -> DataFrame:
    """One row per author entry: triple, priority, names and affiliation."""
    e = author_entries(standing)
    cols = [*ARTICLE_KEY,
            (F.col("pos") + 1).cast("int").alias("priority"),
            first_name_of(F.col("a.given_names")).alias("first_name"),
            clean(F.col("a.sur_name")).alias("sur_name"),
            resolved_affiliation(F.col("affiliations"), F.col("a.aff_ref"))
            .alias("affiliation")]
    if keep_flag:
        cols.append("is_placeholder")
    return e.select(*cols)


def unresolved_affiliations(standing: DataFrame) -> DataFrame:
    """Author entries whose affiliation reference is missing or dangling."""
    e = author_entries(standing).where(~F.col("is_placeholder"))
    ref = F.col("a.aff_ref")
    known = F.coalesce(
        F.exists(F.col("affiliations"), lambda a: a["aff_id"] == ref),
        F.lit(False))
    problem = (F.when(ref.isNull(), F.lit("missing"))
               .when(~known, F.lit("dangling")))
    return (e.select(*ARTICLE_KEY,
                     (F.col("pos") + 1).cast("int").alias("priority"),
                     clean(F.col("a.sur_name")).alias("sur_name"),
                     utrim(ref).alias("aff_ref"),
                     problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def author_vertices(rows: DataFrame) -> DataFrame:
    """One author per (first_name, sur_name) with every affiliation, sorted.

    The list keeps repeats and '' so that each authorship is represented;
    ``collect_list`` is aggregated partially on the map side.
    """
    return (rows.groupBy("first_name", "sur_name")
            .agg(F.array_sort(F.collect_list("affiliation")).alias("affiliations"),
                 F.count(F.lit(1)).alias("n_authorships")))


def distinct_author_affiliations(rows_flagged: DataFrame) -> DataFrame:
    """Authors keyed by surname, first name and affiliation, with articles."""
    per_article = (rows_flagged.where(~F.col("is_placeholder"))
                   .select("sur_name", "first_name", "affiliation", *ARTICLE_KEY)
                   .distinct())
    return (per_article.groupBy("sur_name", "first_name", "affiliation")
            .agg(F.count(F.lit(1)).alias("n_articles")))


def author_article_counts(rows: DataFrame) -> DataFrame:
    """Per author: distinct articles, and those where it is first author.

    Pre-aggregates to one row per (author, article) so that a prolific
    author's rows are spread over many tasks before the final count.
    """
    per_article = (rows.groupBy("first_name", "sur_name", *ARTICLE_KEY)
                   .agg(F.max((F.col("priority") == 1).cast("int")).alias("first")))
    return (per_article.groupBy("first_name", "sur_name")
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.sum("first").cast("bigint").alias("n_first")))


def article_author_lists(rows: DataFrame) -> DataFrame:
    """Per article, its authors sorted by priority."""
    entry = F.struct("priority", "first_name", "sur_name")
    return (rows.groupBy(*ARTICLE_KEY)
            .agg(F.array_sort(F.collect_list(entry)).alias("authors"))
            .withColumn("n_authors", F.size("authors")))


def author_adjacency(rows: DataFrame) -> DataFrame:
    """Per author, its (article, priority) entries in key order."""
    entry = F.struct(*ARTICLE_KEY, "priority")
    return (rows.groupBy("first_name", "sur_name")
            .agg(F.array_sort(F.collect_list(entry)).alias("articles"))
            .withColumn("degree", F.size("articles").cast("bigint")))


def dense_index(df: DataFrame, order_cols: list[str],
                index_col: str = "index") -> DataFrame:
    """Append a gap-free 0-based index following ``order_cols``.

    The rows are range-partitioned and sorted (no single-partition window),
    checkpointed so that the layout is fixed, and numbered inside each
    partition; per-partition offsets come from a table with one row per
    partition, which is tiny whatever the data size.
    """
    spark = df.sparkSession
    from ..session import work_root
    work_root(spark)
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    mid = ordered.withColumn("_mid", F.monotonically_increasing_id())
    mid = mid.withColumn("_part", F.shiftright("_mid", 33))
    sizes = mid.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0))
                           .alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (mid.join(F.broadcast(offsets), "_part")
            .withColumn(index_col, (F.col("_offset") + local).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def _accent_table() -> tuple[str, str]:
    """Characters that are a letter plus combining marks, and that letter.

    Built by rule from the canonical decompositions of the Unicode database
    shipped with Python, for the code points below U+3000.
    """
    import unicodedata
    src, dst = [], []
    for cp in range(0x80, 0x3000):
        ch = chr(cp)
        d = unicodedata.normalize("NFD", ch)
        if len(d) > 1 and all(unicodedata.combining(x) for x in d[1:]):
            src.append(ch)
            dst.append(d[0])
    return "".join(src), "".join(dst)


def folded_name(c: Column) -> Column:
    """Name key for variant detection: accents folded, lower case, no
    hyphens, apostrophes, periods or white space."""
    from ..functions.text import WHITE_SPACE
    src, dst = _accent_table()
    t = F.lower(F.translate(c, src, dst))
    return F.regexp_replace(t, rf"[-'’.{WHITE_SPACE}]", "")


def author_name_variants(rows: DataFrame) -> DataFrame:
    """Author names that fold to the same key, listed together for review.

    Placeholder rows are left out.  One row per folded (sur_name,
    first_name) key held by two or more distinct spellings, with each
    spelling and its number of authorships.
    """
    real = rows.where(~((F.col("first_name") == "") & (F.col("sur_name") == "")))
    per_name = (real.groupBy("sur_name", "first_name")
                .agg(F.count(F.lit(1)).alias("n_authorships"))
                .withColumn("norm_sur_name", folded_name(F.col("sur_name")))
                .withColumn("norm_first_name", folded_name(F.col("first_name"))))
    return (per_name.groupBy("norm_sur_name", "norm_first_name")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.array_sort(F.collect_list(F.struct("sur_name", "first_name",
                                                      "n_authorships"))).alias("variants"))
            .where(F.col("n_variants") > 1))
