"""Corpus operators against brute-force versions over small made-up documents."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from litgraph.llm import (exact_copies, language_model, main_text, mixing, near_copies, pieces,
                          quality_model, quality_rules, repeats, revisits)

WORD = re.compile("[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_pieces_equal_the_library_and_cover_the_text(docs, rows, nothing):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.encode(docs, path, decode=True).collect():
        text = rows[r.doc_id][1] or ""
        assert r.ids == library.encode(text)
        assert r.decoded == library.decode(r.ids)
        assert max(r.ends, default=0) == len(text.encode())
        assert all(a <= b for a, b in zip(r.begins, r.ends, strict=True))
    assert pieces.encode(nothing, path).count() == 0


def test_character_map_replaces_the_longest_prefix():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    rules = proto.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    text, begins, ends = pieces.CharacterMap(rules.precompiled_charsmap).apply("ﾊﾞ①x")
    assert text == "バ1x"
    assert begins.tolist() == [0, 6, 9] and ends.tolist() == [6, 9, 10]


def test_exact_copies_keep_the_greatest_id(docs, rows, nothing):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    for r in exact_copies.mark_copies(docs).collect():
        same = groups[rows[r.doc_id][1] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256((rows[r.doc_id][1] or "").encode()).hexdigest()
    twice = exact_copies.mark_copies(docs.unionByName(docs)).where("kept")
    assert twice.count() == len(groups)
    assert exact_copies.mark_copies(nothing).count() == 0


def test_filters_keep_every_fingerprint_when_packed():
    keys, counts = np.unique(np.random.default_rng(1).integers(0, 2**63, 999, np.uint64),
                             return_counts=True)
    found = [exact_copies.unpack(b, r, m, 5) for b, r, m, _ in exact_copies.pack(keys, counts, 5)]
    assert np.array_equal(np.concatenate(found), keys)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_copies_reach_the_same_groups_as_all_pairs(docs, rows, width, percent, monkeypatch):
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", 100)
    sets, least = {}, {r[0]: r[0] for r in rows}
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[i] = ({tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
                   or ({tuple(words)} if words else set()))
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = sorted((least[a], least[b]), reverse=True)
                least = {k: new if v == old else v for k, v in least.items()}
    found = near_copies.near_copies(docs, width, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == least
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_near_copies_are_linked_through_a_text_without_id(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(a, a + 20))) for i, a in ((1, 0), (None, 2), (2, 4))]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80)
    assert [r.component_id for r in found.collect()] == [1, 1, 1]


def test_copies_near_one_text_are_compared_with_it_alone(spark, monkeypatch):
    """However many there are, each text is sent once, and none to a second comparison."""
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", 1000)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words)] + [" ".join(words[:i % 99] + [f"x{i}"] + words[i % 99 + 1:])
                                 for i in range(80)]
    members = near_copies.stored(spark.createDataFrame(
        [(7, i, 96, 9 if i else 99, text) for i, text in enumerate(texts)],
        "family long, node long, n_shingles long, held long, text string"), "members")
    links, tasks, others = near_copies.around_pivots(members, 5, 80)
    assert sorted(map(tuple, links.collect())) == [(i, 0) for i in range(81)]
    assert tasks.count() == others.count() == 0


def test_repeats_are_removed_byte_for_byte(docs, rows, nothing):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - repeats.LENGTH + 1):
            string = data[p:p + repeats.LENGTH]
            if string in seen:
                gone[p:p + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(string)
        want[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == want
    assert repeats.remove_repeats(nothing).count() == 0


def test_strings_of_common_anchors_leave_a_task_once():
    passage = bytes(range(65, 91)) * 5
    docs = [(i, b"%03d" % i + passage) for i in (5, 3, *range(6, 300), 4)]
    places = [{"start": 0, "size": 34, "anchor": 7, "common": True}]
    batch = pa.RecordBatch.from_pylist([{"doc": i, "text": t, "places": places} for i, t in docs])
    rows = [r for b in repeats.cut([batch, batch], 16) for r in b.to_pylist()]
    sent = [r["bytes"] for r in rows if r["bytes"]]
    assert sorted(sent) == sorted({t[k:k + repeats.LENGTH] for _, t in docs for k in range(34)})
    gone = {(r["doc"], k) for r in rows if not r["bytes"]
            for k in range(r["start"], r["start"] + r["size"])}
    earliest = {}
    for i, t in sorted(docs):
        for k in range(34):
            earliest.setdefault(t[k:k + repeats.LENGTH], (i, k))
    assert gone == {(i, k) for i, _ in docs for k in range(34)} - set(earliest.values())


def test_common_anchors_do_not_change_what_repeats(docs):
    texts = docs.select("doc_id", "text").where("text is not null")
    suspects = repeats.find_fragments(texts, 4).where("anchor is not null").cache()
    found = [{(r.doc, k) for r in repeats.partial_repeats(
        texts, suspects.withColumn("common", F.lit(common))).collect()
        for k in range(r.start, r.start + r.size)} for common in (False, True)]
    assert found[0] and found[0] == found[1]


def test_quality_counts_and_limits(docs, rows, nothing):
    for r in quality_rules.judge(docs).collect():
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(inside))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge(nothing).count() == 0


def test_quality_limits_follow_the_group(spark):
    def text(i, n, symbols):
        return " ".join(f"word{(i + 1) * k % 307}{'#' * (k <= symbols)}" for k in range(1, n + 1))

    # Plain texts and texts full of symbols, made up for the test.
    rows = [(i, text(i, 40 + i % 30, 0), "plain") for i in range(150)]
    rows += [(i, text(i, 60, 18 + i % 5 * 3), "code") for i in range(150, 300)]
    rows += [(300, text(7, 50, 1), "plain"), (301, text(7, 12, 2), "plain"),
             (302, text(7, 80, 30), "plain")]
    table = spark.createDataFrame([(*r, "en") for r in rows],
                                  "doc_id long, text string, source string, lang string")
    assert [r.doc_id for r in quality_rules.judge(table).where("not kept").collect()] == [302]


def test_mixing_meets_targets(docs, rows):
    planned = mixing.plan(docs.withColumn("member_of", F.array("source"))).collect()
    taken = Counter()
    for r in planned:
        assert r.times <= 2 and r.size == len(WORD.findall(rows[r.doc_id][1] or ""))
        taken[r.source] += r.size * r.times
    longest = max(r.size for r in planned)
    assert all(abs(taken[r.source] - r.target) <= longest for r in planned)


def test_overlapping_sources_are_filled_without_needless_repeats():
    taken = mixing.route({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100}, 2)
    assert taken == {("a",): 100, ("a", "b"): 100}


def test_language_model_counts_and_normalisation(docs, rows, nothing):
    counts = Counter(w for r in rows for w in [*WORD.findall(lower(r[1])), "\n"])
    total = sum(counts.values())
    for r in language_model.score(docs, docs).collect():
        own = [*WORD.findall(lower(rows[r.doc_id][1])), "\n"]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), len(own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score(docs, nothing).where("n_known > 0").count() == 0
    model = language_model.LogBilinearModel(np.full(language_model.CLASSES, 1 / 256, np.float32))
    one = np.zeros((language_model.CONTEXT, language_model.CLASSES), int)
    every = model.log10(one, np.arange(language_model.CLASSES))
    assert (10.0 ** every).sum() == pytest.approx(1, abs=1e-4)


def test_quality_model_separates_held_out_texts(spark):
    rows = [(i, " ".join(f"w{i * k % 97}{'###' if i % 2 else ''}" for k in range(30)), 1 - i % 2)
            for i in range(200)] + [(200, None, None), (201, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(table.drop("quality"), table.where("doc_id < 150"))
    scores = {r.doc_id: r.score for r in quality_model.score(table, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(150, 200))
    assert 0 <= scores[200] == scores[201] <= 1


def test_quality_model_without_two_classes(spark, docs):
    for good, least in (([], 0.5), ([1, 1, 1], 0.7)):
        labels = spark.createDataFrame(list(enumerate(good)), "doc_id long, quality int")
        scores = {r.score for r in quality_model.score(docs, quality_model.train(docs, labels))
                  .select("score").collect()}
        assert len(scores) == 1 and least <= min(scores) < 1


def test_empty_tables_give_empty_results(spark, nothing):
    assert near_copies.near_copies(nothing).count() == 0
    assert mixing.take_mix(spark, nothing, "").count() == 0
    assert main_text.extract(spark.createDataFrame([], "page_id long, html string")).count() == 0
    assert quality_rules.keep_good(spark, nothing, "").count() == 0


def test_main_text_leaves_boilerplate_out(spark):
    page = ("<html><head><title>T</title></head><body><header><a href=/>Home</a></header>"
            "<div class='cookie-notice'>We use cookies.</div><main><h1>A &amp; B</h1>"
            "<p>First <b>line</b>\n of text.<p>Second one.<script>x('<p>')</script></main>"
            "<aside>More</aside><section id=comments><p>Nice article, thanks a lot!</p></section>"
            "<form>Mail <input></form><footer>&copy; 2024</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain <"), (5, "<p")],
                                  "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert found[1] == "A & B\nFirst line of text.\nSecond one."
    assert found[2] == found[3] == ""


@pytest.mark.parametrize("element", [
    "<script>for(i=0;i<n;i++)f(i)</script>", "<SCRIPT>if(a<b&&c)d='\"'</Script >",
    "<script><!-- hide\nf()</script>", "<script><!-- w('<script>x</script>') --></script>",
    "<style>a:after{content:'<b'}</style>", "<template><script>a<b</script></template>",
    "<textarea>x <y</textarea>", "<script src=x.js></script>", "<svg><title>x</svg>"])
def test_text_behind_raw_text_elements_stays(element):
    page = f"<article><p>The first line.</p>{element}<p>The second line.</p></article>"
    assert main_text.main_text(page) == "The first line.\nThe second line."


@pytest.mark.parametrize(("before", "after"), [
    ("<form action=/page>", "</form>"), ("<div class='layout has-sidebar'>", "</div>"),
    ("<div class=with-header>", "</div>"), ("<div class='sidebar left'>", "</div>")])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_elements_around_the_article_do_not_hide_it(before, after, tag):
    page = (f"<body>{before}<nav><a href=/>Home</a></nav><{tag}><h1>News</h1><p>The first line of "
            f"the story.</p></{tag}><aside>More</aside><section class=comments><article>Nice!"
            f"</article></section><form>Mail <input></form>{after}<footer>Imprint</footer>")
    assert main_text.main_text(page) == "News\nThe first line of the story."


def test_comments_longer_than_the_article_stay_out():
    page = ("<div id=post><h1>News</h1><p>A short story.</p></div><section id=comments><article>"
            f"<h1>Me</h1><p>{'I have a lot to say. ' * 30}</p></article></section>")
    assert main_text.main_text(page) == "News\nA short story."


def test_the_cut_overrules_a_doubtful_name_between_content():
    line = "The company now sells every third bicycle in the country, and its rivals expect it to grow."
    part = f"<div class=market-share><p>{line}</p></div>"
    story = f"<p>{'It has been a good year. ' * 9}</p>"
    (text, linked, node), = main_text.text_blocks(part)
    keep, drop = main_text.costs(text, linked, node)
    assert keep < drop and main_text.main_text(part) == ""
    assert line in main_text.main_text(f"<article>{story}{part}{story}</article>").split("\n")
    assert line not in main_text.main_text(f"<nav>Home</nav>{part}<footer>Imprint</footer>")


def test_revisits_take_the_latest_earlier_response(spark):
    def headers(tag):
        return f"HTTP/1.1 200 OK\r\nETag: {tag}\r\nContent-Length: 9\r\nAge: 1"

    rows = [("a", "response", "http://www.X.org/p/?utm_source=q", "2024-01-01 00:00:00", 200, "1"),
            ("b", "response", "https://x.org/p#top", "2024-01-01 05:00:00", 200, "2"),
            ("c", "revisit", "https://x.org/p", "2024-01-01 04:59:00", 304, "1"),
            ("d", "revisit", "https://x.org/p", "2024-01-01 05:00:01", 304, "W/2"),
            ("e", "revisit", "https://x.org/p", "2024-01-02 00:00:00", 304, "3"),
            ("f", "revisit", "https://x.org/p", "2024-01-01 00:00:00", 304, "1"),
            ("g", "revisit", None, None, 304, "1"),
            ("h", "response", "https://x.org/q?ref=main", "2024-01-01 00:00:00", 200, "1"),
            ("i", "revisit", "https://x.org/q?ref=dev", "2024-01-01 01:00:00", 304, "1"),
            ("j", "revisit", "https://x.org/q?ref=main", "2024-01-01 01:00:00", 200, "1")]
    table = spark.createDataFrame(
        [(*r[:5], headers(r[5]), r[0]) for r in rows],
        "record_id string, warc_type string, target_uri string, warc_date string, status int,"
        "headers string, payload_digest string").withColumn(
        "warc_date", F.col("warc_date").cast("timestamp"))
    found = {r.record_id: (r.refers_to, r.outcome) for r in revisits.resolve(table).collect()}
    assert found == {"c": ("a", "resolved"), "d": ("b", "resolved"), "e": ("b", "changed"),
                     "f": (None, "missing"), "g": (None, "missing"), "i": (None, "missing"),
                     "j": ("h", "changed")}
    assert revisits.resolve(table.limit(0)).count() == 0
