"""Quality rules with thresholds learned from the corpus itself.

Fixed cut-offs reject whole languages or sources whose texts are simply
different.  Here every (language, source) group gets its own limits: a KLL
quantile sketch of each measure is built per group, groups with few documents
borrow the sketch merged over their language, and the limits are outlier
fences around the group's middle half.  A text is rejected when it lies beyond
its limit by more than chance allows for a text of its length, so one odd
character in a short text, or a few in a long one, do no harm even where the
whole middle half is alike.  Two fixed base rules remain: too few words, and too
much text inside repeated five-word windows.

All steps are native column expressions.  Sketches are combined on the map
side, so a source with a third of all rows costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lexicon import broadcast_if_small
from .tables import read_corpus, stored

WHITE_SPACE = r"[ \x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SMALL_GROUP = 100
FENCE = 3.0

#: Measures with an upper limit: what is counted, and the size that it is a share of.
UPPER = {"symbol_share": ("n_symbols", "word_chars"), "capital_share": ("n_capitals", "word_chars"),
         "exclamation_share": ("n_exclamations", "word_chars"),
         "duplicate_line_share": ("n_dup_lines", "n_lines"),
         "mean_word_length": ("word_chars", "n_words")}
SIZES = ["word_chars", "n_lines", "n_words"]

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, wherever the optimizer moves it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur at least twice.

    Starts of equal windows are neighbours once (hash, start) pairs are sorted;
    the words covered by the sorted starts are the distances between them, each
    at most one window.
    """
    def covered(starts: Column) -> Column:
        last = F.element_at(starts, -1) + WINDOW
        following = F.concat(F.slice(starts, 2, F.size(starts)), F.array(last))
        return F.aggregate(
            F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n)

    def equal_neighbours(pairs: Column) -> Column:
        found = F.filter(
            F.zip_with(F.slice(pairs, 1, F.size(pairs) - 1), F.slice(pairs, 2, F.size(pairs)),
                       lambda a, b: F.when(a["hash"] == b["hash"],
                                           F.array(a["start"], b["start"]))),
            lambda pair: pair.isNotNull())
        return F.sort_array(F.array_distinct(F.flatten(found)))

    def repeated(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                      _let(_let(pairs, equal_neighbours), covered)).otherwise(F.lit(0))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) > WINDOW, _let(_let(hashes, windows), repeated)
                  ).otherwise(F.lit(0)).cast("long")


def _text_counts(repeats: bool) -> Column:
    """Struct of the word, character and line counts of the column text."""
    def counted(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_exclamations": F.regexp_count(text, F.lit("!")),
        } | ({"n_repeat_words": _repeated_words(words)} if repeats else {})
        return F.struct(*(n.cast("long").alias(name) for name, n in counts.items()))

    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    return _let(words, lambda w: _let(lines, lambda found: counted(text, w, found)))


def _size(counts: Column, name: str) -> Column:
    return F.greatest(counts[name], F.lit(1)).cast("double")


def _measures(counts: Column) -> dict[str, Column]:
    """The measures that get limits, as shares of a text's words, characters or lines."""
    return {name: counts[count] / _size(counts, size) for name, (count, size) in UPPER.items()}


def group_limits(docs: DataFrame) -> DataFrame:
    """Upper limits of every measure for each (lang, source) of ``docs``.

    Columns: group_lang, group_source, limits (struct with a double per
    measure, and the median of each size).  Documents below the least number of words do not count.  A null
    language or source is a group like any other.
    """
    measured = docs.select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
        _let(_text_counts(repeats=False), lambda counts: F.when(
            counts["n_words"] >= MIN_WORDS,
            F.struct(*(m.alias(name) for name, m in _measures(counts).items()),
                     *(_size(counts, name).alias(name) for name in SIZES)))).alias("of"))
    own = stored(measured.groupBy("group_lang", "group_source").agg(
        F.count("of").alias("n"),
        *(F.kll_sketch_agg_double(F.col("of")[name]).alias(name) for name in [*UPPER, *SIZES])),
        "quality_sketches")
    shared = own.groupBy(F.col("group_lang").alias("shared_lang")).agg(
        *(F.kll_merge_agg_double(name).alias(f"shared_{name}") for name in [*UPPER, *SIZES]))
    joined = own.join(shared, F.col("group_lang").eqNullSafe(F.col("shared_lang")))

    def quantile(name: str, share: float) -> Column:
        sketch = F.when(F.col("n") >= SMALL_GROUP, F.col(name)).otherwise(F.col(f"shared_{name}"))
        return F.when(F.kll_sketch_get_n_double(sketch) > 0,
                      F.kll_sketch_get_quantile_double(sketch, F.lit(share)))

    def limit(name: str) -> Column:
        low, high = quantile(name, 0.25), quantile(name, 0.75)
        return (high + FENCE * (high - low)).alias(name)

    return joined.select("group_lang", "group_source", F.struct(
        *(limit(name) for name in UPPER),
        *(quantile(name, 0.5).alias(name) for name in SIZES)).alias("limits"))


def _with_chance(limit: Column, size: Column, usual: Column) -> Column:
    """``limit`` plus FENCE standard errors of a count over ``size``, at most the usual size.

    Texts longer than usual get no narrower limit.  A limit below one count in
    that size is taken as one, as nothing less can be seen.
    """
    size = F.least(size, usual)
    return limit + FENCE * F.sqrt(F.greatest(limit, 1 / size) / size)


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts and the columns ``base_failed`` and ``kept``.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    base_failed and kept (boolean); ``docs`` needs text, lang and source, and
    input columns with those names are replaced.  A null or empty text has no
    words and fails.  Repeated rows are judged alike.
    """
    docs = docs.drop(*COUNTS, "base_failed", "kept")

    def verdict(counts: Column) -> Column:
        failed = ((counts["n_words"] < MIN_WORDS)
                  | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))
        within = F.lit(True)
        for name, measure in _measures(counts).items():
            size, limits = UPPER[name][1], F.col("limits")
            within &= F.coalesce(measure <= _with_chance(
                limits[name], _size(counts, size), limits[size]), F.lit(True))
        return F.struct(*(counts[c].alias(c) for c in COUNTS), failed.alias("base_failed"),
                        (~failed & within).alias("kept"))

    limits = broadcast_if_small(stored(group_limits(docs), "quality_limits"))
    return (docs.join(limits, F.col("lang").eqNullSafe(F.col("group_lang"))
                      & F.col("source").eqNullSafe(F.col("group_source")), "left")
            .withColumn("_verdict", _let(_text_counts(repeats=True), verdict))
            .select(*docs.columns, "_verdict.*"))


def document_quality(spark, data_dir):
    """Judge every document of the corpus; one row per document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs).drop("text", "lang", "source")


def keep_good(spark, docs, data_dir):
    """The documents that pass the base rules and their group's limits."""
    return judge(docs).where("kept").select(*docs.columns)
