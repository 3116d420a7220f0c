"""Learned tagger quality and the caller-supplied model hook."""

from conftest import data_dir
from litgraph.plans import keywords, tagging


def test_learned_tagger_beats_bounds(spark):
    d = data_dir("sf0.01")
    report = {r.model: r.accuracy for r in tagging.held_out_report(spark, d).collect()}
    assert report["learned"] >= 0.90
    assert report["learned"] >= report["most_frequent"] - 0.01


def test_learned_tagger_tags_every_word_token(spark):
    d = data_dir("odd")
    got = {(r.pmc, r.pmid, r.doi, r.position, r.token)
           for r in tagging.learned_token_tagger(spark, d).collect()}
    want = {(r.pmc, r.pmid, r.doi, r.position, r.token)
            for r in keywords.abstract_tokens(spark, d).collect() if not r.is_punct}
    assert got == want


def test_lexicon_model_matches_native_tagging(spark):
    d = data_dir("odd")
    got = sorted(tuple(r) for r in tagging.annotate_abstracts_with_model(spark, d).collect())
    want = sorted((r.pmc, r.pmid, r.doi, r.position, r.token, r.tag, r.pos, r.is_stop,
                   r.tag == r.token and r.pos == "PUNCT")
                  for r in keywords.tagged_abstract_tokens(spark, d).collect())
    assert got == want
