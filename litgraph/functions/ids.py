"""Repeatable vertex and edge ids.

An id is a hash of the natural key, so it is the same in every run, whatever
the partitioning or input order, and it needs no join or shuffle to attach:
an edge row computes the ids of both of its ends from the keys it already
carries.  Each key part is length-prefixed before hashing so that
('ab', 'c') and ('a', 'bc') never collide; nulls count as ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col

ARTICLE_PREFIX = "art-"
AUTHOR_PREFIX = "author-"
KEYWORD_PREFIX = "keyword-"

LABEL_PREFIX = {
    "article": ARTICLE_PREFIX,
    "author": AUTHOR_PREFIX,
    "keyword": KEYWORD_PREFIX,
}


def key_hash(*parts: Column | str) -> Column:
    """Hex md5 of the length-prefixed key parts."""
    pieces = []
    for p in parts:
        v = F.coalesce(as_col(p).cast("string"), F.lit(""))
        pieces.append(F.concat(F.length(v).cast("string"), F.lit(":"), v))
    return F.md5(F.concat(*pieces))


def vertex_id(label: str, *parts: Column | str) -> Column:
    """'art-…', 'author-…' or 'keyword-…' followed by the key hash."""
    return F.concat(F.lit(LABEL_PREFIX[label]), key_hash(*parts))


def article_id(pmc="pmc", pmid="pmid", doi="doi") -> Column:
    return vertex_id("article", pmc, pmid, doi)


def author_id(first_name="first_name", sur_name="sur_name") -> Column:
    return vertex_id("author", first_name, sur_name)


def keyword_id(keyword="keyword", tag="tag") -> Column:
    return vertex_id("keyword", keyword, tag)


def edge_id(label: str, src: Column | str, dst: Column | str,
            weight: Column | str | None = None) -> Column:
    """One id per edge, shared by its two stored copies.

    A wrote edge is identified by its ends and its priority (one author may
    hold two positions on one article); a present_in edge by its ends.
    """
    parts = [F.lit(label), src, dst]
    if weight is not None:
        parts.append(weight)
    return F.concat(F.lit("e-"), key_hash(*parts))
