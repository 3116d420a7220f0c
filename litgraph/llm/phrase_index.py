"""Find benchmark items in training documents through a positional inverted index.

The index holds one posting for every place of every word that any item has:
the word's hash, the document and the position.  A phrase is looked up from its
rarest word.  Each posting of that word says where the phrase would begin, and
the postings of the next two rarest words, moved by their distance to it, confirm
or drop that place.  Only what is left is compared word by word, again through the
index.  Words that are merely close to where the phrase has them give a proximity
match, which finds items that were slightly edited.

All steps are native column expressions, joins and aggregations.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.lexicon import broadcast_if_small
from .tables import read_corpus, stored

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WIDTH = 10
SLACK = 2
PLACE = ["item", "doc", "start"]


def _words(text: str) -> Column:
    """Words of a text; the first and the last may be empty."""
    return F.split(F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase),
                   SEPARATORS)


def item_words(items: DataFrame) -> DataFrame:
    """item (a number for the row), item_id as text, and terms, the hashes of its words.

    Repeated rows count once, and items without words are left out.
    """
    words = items.select(F.col("item_id").cast("string"), F.transform(
        F.array_remove(_words("text"), ""), lambda w: F.xxhash64(w)).alias("terms"))
    return words.where(F.size("terms") > 0).distinct().select(
        F.monotonically_increasing_id().alias("item"), "item_id", "terms")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings (term, doc, pos) of the words in ``terms``, and one row for each document.

    ``doc`` is a number for the row of ``docs``, so repeated ids do no harm.  The
    row of a document has a term that no word has, its doc_id and n_words.
    """
    words = F.col("words")
    blank = (words[0] == "").cast("int") + (F.element_at(words, -1) == "").cast("int")
    tokens = (docs.select("doc_id", F.monotonically_increasing_id().alias("doc"),
                          _words("text").alias("words"))
              .select("doc_id", "doc", F.greatest(F.size(words) - blank, F.lit(0)).cast("long")
                      .alias("n_words"),
                      F.posexplode(F.concat(F.array(F.lit(" ")), words)).alias("pos", "word")))
    first = F.col("pos") == 0
    wanted = terms.select("term").distinct().unionByName(
        terms.sparkSession.range(1).select(F.xxhash64(F.lit(" ")).alias("term"))).distinct()
    return tokens.select(
        F.xxhash64("word").alias("term"), "doc", "pos", F.when(first, F.col("doc_id")).alias("doc_id"),
        F.when(first, F.col("n_words")).alias("n_words")).join(
        broadcast_if_small(wanted), "term", "left_semi")


def _anchors(items: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """The three rarest words of every window of every item: ``rare``, structs of at and term.

    Windows with a word that no document has are left out, as nothing can match.
    Windows that have the same three words in common need only one look-up.
    """
    size = F.size("terms")
    windows = items.select("item", "terms", F.explode(F.sequence(
        F.lit(0), F.greatest(size - width, F.lit(0)))).alias("window"))
    places = windows.select("item", "window", F.posexplode(
        F.slice("terms", F.col("window") + 1, F.lit(width))).alias("at", "term"))
    counts = index.groupBy("term").agg(F.count("doc").alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce("n", F.lit(0)).alias("n"), (F.col("at") + F.col("window")).alias("at"), "term")))
    return (places.join(counts, "term", "left").groupBy("item", "window")
            .agg(ordered.alias("words")).where(F.col("words")[0]["n"] > 0)
            .select("item", F.transform(F.slice("words", 1, 3), lambda w: F.struct(
                w["at"].alias("at"), w["term"].alias("term"))).alias("rare")).distinct())


def near_places(items: DataFrame, index: DataFrame, width: int, slack: int) -> DataFrame:
    """Where the three rarest words of a window are near their places in an item.

    Columns item, doc, start (where the item would begin) and exact, whether all
    three are right in place.  Each may be up to ``slack`` positions away from
    where the rarest puts it.
    """
    anchors = stored(_anchors(items, index, width), "anchors")
    rarest = F.col("rare")[0]
    begins = index.join(broadcast_if_small(anchors.withColumn("term", rarest["term"])), "term").select(
        "item", "doc", (F.col("pos") - rarest["at"]).alias("start"), "rare")
    others = F.slice("rare", 2, 2)
    expected = begins.select(*PLACE, "rare", F.posexplode_outer(others).alias("which", "word")).select(
        *PLACE, "rare", "which", F.col("word.term").alias("term"), F.col("word.at").alias("at"),
        F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("off"))
    expected = expected.withColumn("pos", F.col("start") + F.col("at") + F.col("off"))
    alone = expected.where("which is null and off = 0").select(*PLACE, F.lit(True).alias("exact"))
    rare = anchors.select(F.explode(F.slice("rare", 2, 2)["term"]).alias("term")).distinct()
    found = expected.join(index.select("term", "doc", "pos").join(
        broadcast_if_small(rare), "term", "left_semi"), ["term", "doc", "pos"]).groupBy(
        *PLACE, "rare").agg(F.count_distinct("which").alias("n"),
                            F.sum((F.col("off") == 0).cast("int")).alias("in_place"))
    others_n = F.size("rare") - 1
    return found.where(F.col("n") == others_n).select(
        *PLACE, (F.col("in_place") == others_n).alias("exact")).unionByName(alone).groupBy(
        *PLACE).agg(F.max("exact").alias("exact"))


def phrases(items: DataFrame, index: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """Runs of at least ``width`` words, or a whole shorter item, that a document has in order.

    ``places`` are those from ``near_places``.  Columns: item, item_id, doc, begin
    (a position in the document) and n, the number of words.
    """
    expected = places.where("exact").join(broadcast_if_small(items), "item").select(
        *PLACE, "item_id", F.least(F.size("terms"), F.lit(width)).alias("least"),
        F.posexplode("terms").alias("at", "term")).withColumn("pos", F.col("start") + F.col("at"))
    left = places.where("exact").select("doc").distinct()
    found = expected.join(index.select("term", "doc", "pos").join(left, "doc", "left_semi"),
                          ["term", "doc", "pos"])
    in_order = Window.partitionBy(*PLACE).orderBy("at")
    return (found.withColumn("run", F.col("at") - F.row_number().over(in_order))
            .groupBy(*PLACE, "item_id", "least", "run")
            .agg(F.min("pos").alias("begin"), F.count("pos").alias("n"))
            .where("n >= least").select("item", "item_id", "doc", "begin", "n"))


def contamination(docs: DataFrame, items: DataFrame, width: int = WIDTH, slack: int = SLACK
                  ) -> DataFrame:
    """What every row of ``docs`` (doc_id, text) has of ``items`` (item_id, text).

    Columns: doc_id, n_words, n_hit (words inside a run of ``width`` words of an
    item, or inside a whole shorter item), item_ids (the sorted ids of those items)
    and n_near, the number of items with a window whose three rarest words are
    near their places.  Null and empty texts have no words and match nothing.  A
    match with an item whose id is null counts, but has no id to list.
    """
    items = stored(item_words(items), "item_words")
    index = stored(postings(docs, items.select(F.explode("terms").alias("term"))), "postings")
    places = stored(near_places(items, index, width, slack), "near_places")
    spans = stored(phrases(items, index, places, width), "phrases")
    hits = spans.select("doc", F.explode(F.sequence(
        F.col("begin"), F.col("begin") + F.col("n") - 1)).alias("pos")).distinct().groupBy("doc").agg(
        F.count("pos").alias("n_hit"))
    named = spans.groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    near = places.select("doc", "item").distinct().groupBy("doc").agg(F.count("item").alias("n_near"))
    none = F.lit(0).cast("long")
    return (index.where("n_words is not null").select("doc", "doc_id", "n_words")
            .join(hits, "doc", "left").join(named, "doc", "left").join(near, "doc", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce("n_near", none).alias("n_near")))


def contaminated_documents(spark, data_dir):
    """Every document with the benchmark items that it has in part or whole."""
    found = contamination(read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
                          read_corpus(spark, data_dir, "benchmark").select("item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near")
