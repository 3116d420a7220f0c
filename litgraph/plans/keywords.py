"""Jobs over abstract text: tokens, tags, keyword counts and keyword reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import keywords as kw
from ..operators import records as rec
from ..operators import related
from ..operators import topics
from ..operators.ranking import top_k_per_group
from ..schema import ARTICLE_KEY
from ..session import fresh_dir
from ..functions import ids
from ..sources.tables import tag_lexicon, tagged_tokens
from .records import standing
from .sqltext import AUTHORSHIP, KEYWORD_COUNTS, STANDING, TAGGED, TOKENS, vertex_id


def tagged(spark: SparkSession, data_dir: str, carry=()) -> DataFrame:
    std = standing(spark, data_dir)
    return kw.tag_tokens(kw.abstract_tokens(std, list(carry)),
                         tag_lexicon(spark, data_dir))


def counts(spark: SparkSession, data_dir: str, carry=()) -> DataFrame:
    """keyword_counts, optionally carrying article columns such as the year."""
    return kw.keyword_counts_of(standing(spark, data_dir), tag_lexicon(spark, data_dir),
                                list(carry))


def abstract_tokens(spark, data_dir):
    """Ordered word and punctuation tokens of every abstract."""
    return kw.abstract_tokens(standing(spark, data_dir))


ABSTRACT_TOKENS_SQL = f"""
with {STANDING}, {TOKENS}
select pmc, pmid, doi, position, token, is_punct from tokens"""


def tagged_abstract_tokens(spark, data_dir):
    """Every abstract token with fine tag, coarse part of speech, stop flag."""
    return tagged(spark, data_dir).select(
        *ARTICLE_KEY, "position", "token", "tag", "pos", "is_stop")


TAGGED_ABSTRACT_TOKENS_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}
select pmc, pmid, doi, position, token, tag, pos, is_stop from tagged"""


def content_tokens(spark, data_dir):
    """Abstract tokens without stop words and punctuation, case kept."""
    return kw.content_tokens(tagged(spark, data_dir)).select(
        *ARTICLE_KEY, "position", "token", "tag")


CONTENT_TOKENS_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
select pmc, pmid, doi, position, token, tag from content"""


def keyword_counts(spark, data_dir):
    """Occurrences of each (keyword, tag) per article, placeholder included."""
    return counts(spark, data_dir)


KEYWORD_COUNTS_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
select pmc, pmid, doi, keyword, tag, count from kw_counts"""


def keyword_vertices(spark, data_dir):
    """Keyword vocabulary with lowest per-article count and article count."""
    return kw.keyword_vertices(counts(spark, data_dir))


KEYWORD_VERTICES_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
select keyword, tag, min(count) as min_count, count(*) as n_articles
from kw_counts group by keyword, tag"""


def keyword_adjacency(spark, data_dir):
    """Per keyword, the complete sorted list of its articles with counts."""
    return kw.keyword_adjacency(counts(spark, data_dir))


KEYWORD_ADJACENCY_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
select keyword, tag,
       list({{'pmc': pmc, 'pmid': pmid, 'doi': doi, 'count': count}}
            order by pmc, pmid, doi) as articles,
       count(*) as degree
from kw_counts group by keyword, tag"""


def present_in_edges(spark, data_dir):
    """Keyword -> article edges with vertex ids at both ends, stored."""
    c = counts(spark, data_dir)
    edges = c.select(ids.keyword_id().alias("keyword_id"),
                     ids.article_id().alias("article_id"),
                     "keyword", "tag", *ARTICLE_KEY, "count")
    path = fresh_dir(spark, "present_in")
    edges.write.mode("overwrite").parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


PRESENT_IN_EDGES_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
select {vertex_id("keyword-", "keyword", "tag")} as keyword_id,
       {vertex_id("art-", "pmc", "pmid", "doi")} as article_id,
       keyword, tag, pmc, pmid, doi, count
from kw_counts"""


def top_keywords_per_article(spark, data_dir):
    """Each article's five strongest keywords by count."""
    return kw.top_keywords_per_article(counts(spark, data_dir))


TOP_KEYWORDS_PER_ARTICLE_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
select * from (
  select pmc, pmid, doi,
         cast(row_number() over (partition by pmc, pmid, doi
              order by count desc, keyword, tag) as integer) as rank,
         keyword, tag, count
  from kw_counts) where rank <= 5"""


def top_articles_per_keyword(spark, data_dir):
    """Each keyword's ten strongest articles by count."""
    return kw.top_articles_per_keyword(counts(spark, data_dir))


TOP_ARTICLES_PER_KEYWORD_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
select * from (
  select keyword, tag,
         cast(row_number() over (partition by keyword, tag
              order by count desc, pmc, pmid, doi) as integer) as rank,
         pmc, pmid, doi, count
  from kw_counts where not (keyword = '' and tag = '')) where rank <= 10"""


def keyword_trends_by_year(spark, data_dir):
    """Per year and keyword: articles mentioning it and total occurrences."""
    return kw.keyword_trends_by_year(counts(spark, data_dir, ["publication_year"]))


KEYWORD_TRENDS_BY_YEAR_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
select s.publication_year, k.keyword, k.tag, count(*) as n_articles,
       sum(k.count) as total_count
from kw_counts k join standing s using (pmc, pmid, doi)
where not (k.keyword = '' and k.tag = '')
group by s.publication_year, k.keyword, k.tag"""


def keyword_cooccurrence(spark, data_dir):
    """Keyword pairs that share at least three abstracts."""
    return kw.keyword_cooccurrence(counts(spark, data_dir))


KEYWORD_COOCCURRENCE_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
, real as (select pmc, pmid, doi, keyword, tag from kw_counts
           where not (keyword = '' and tag = ''))
select a.keyword as keyword_a, a.tag as tag_a, b.keyword as keyword_b, b.tag as tag_b,
       count(*) as n_articles
from real a join real b using (pmc, pmid, doi)
where a.keyword < b.keyword or (a.keyword = b.keyword and a.tag < b.tag)
group by all having count(*) >= 3"""


def lexicon_from_gold_tags(spark, data_dir):
    """Word lexicon from hand-tagged sentences: most frequent tag per word."""
    return kw.lexicon_from_gold_tags(tagged_tokens(spark, data_dir))


LEXICON_FROM_GOLD_TAGS_SQL = """
with rows as (select lower(token) as word, tag, pos from tagged_tokens where tag is not null),
per_tag as (select word, tag, count(*) as nt from rows group by word, tag),
best_tag as (select * from (select *, row_number() over (partition by word
             order by nt desc, tag) as r from per_tag) where r = 1),
per_pos as (select word, tag, pos, count(*) as np from rows where pos is not null
            group by word, tag, pos),
best_pos as (select * from (select *, row_number() over (partition by word, tag
             order by np desc, pos) as r from per_pos) where r = 1),
totals as (select word, count(*) as n from rows group by word)
select b.word, b.tag, p.pos, t.n, b.nt / t.n as share
from best_tag b join totals t using (word)
left join best_pos p on p.word = b.word and p.tag = b.tag"""


def articles_per_year(spark, data_dir):
    """Per year: articles, authorless articles, keywordless articles, authorships."""
    std = standing(spark, data_dir)
    n_auth = F.coalesce(F.size("authors"), F.lit(0))
    a = (std.groupBy("publication_year")
         .agg(F.count(F.lit(1)).alias("n_articles"),
              F.sum((n_auth == 0).cast("long")).alias("n_without_authors"),
              F.sum(F.greatest(n_auth, F.lit(0))).cast("bigint").alias("n_authorships")))
    k = (counts(spark, data_dir, ["publication_year"])
         .where(kw.is_placeholder_keyword())
         .groupBy("publication_year").agg(F.count(F.lit(1)).alias("n_without_keywords")))
    return (a.join(k, "publication_year", "left")
            .select("publication_year", "n_articles", "n_without_authors",
                    F.coalesce("n_without_keywords", F.lit(0)).cast("bigint")
                    .alias("n_without_keywords"),
                    "n_authorships"))


ARTICLES_PER_YEAR_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
select s.publication_year, count(*) as n_articles,
       count(*) filter (where coalesce(len(s.authors), 0) = 0) as n_without_authors,
       count(*) filter (where k.pmc is not null) as n_without_keywords,
       cast(coalesce(sum(len(s.authors)), 0) as bigint) as n_authorships
from standing s left join (select * from kw_counts where keyword = '' and tag = '') k
  using (pmc, pmid, doi)
group by s.publication_year"""


def author_keyword_profile(spark, data_dir):
    """Each author's five most used keywords over the articles they wrote."""
    std = standing(spark, data_dir)
    authors = (rec.authorship_rows(std)
               .where(~((F.col("first_name") == "") & (F.col("sur_name") == "")))
               .select("sur_name", "first_name", *ARTICLE_KEY).distinct())
    c = counts(spark, data_dir).where(~kw.is_placeholder_keyword())
    totals = (authors.join(c, ARTICLE_KEY)
              .groupBy("sur_name", "first_name", "keyword", "tag")
              .agg(F.sum("count").cast("bigint").alias("total")))
    order = [F.col("total").desc(), F.col("keyword"), F.col("tag")]
    r = top_k_per_group(totals, ["sur_name", "first_name"], order, 5,
                        salt_cols=["keyword", "tag"])
    return r.select("sur_name", "first_name", "rank", "keyword", "tag", "total")


AUTHOR_KEYWORD_PROFILE_SQL = f"""
with {STANDING}, {AUTHORSHIP}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
, au as (select distinct sur_name, first_name, pmc, pmid, doi from authorship
         where not (first_name = '' and sur_name = '')),
tot as (select au.sur_name, au.first_name, k.keyword, k.tag, sum(k.count) as total
        from au join kw_counts k using (pmc, pmid, doi)
        where not (k.keyword = '' and k.tag = '')
        group by all)
select * from (
  select sur_name, first_name,
         cast(row_number() over (partition by sur_name, first_name
              order by total desc, keyword, tag) as integer) as rank,
         keyword, tag, cast(total as bigint) as total
  from tot) where rank <= 5"""


def keyword_degree_histogram(spark, data_dir):
    """Keywords per power-of-two degree bucket, to size adjacency rows."""
    return kw.keyword_degree_histogram(counts(spark, data_dir))


KEYWORD_DEGREE_HISTOGRAM_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
, deg as (select keyword, tag, count(*) as degree from kw_counts group by keyword, tag)
select cast(floor(log2(degree)) as integer) as bucket,
       cast(1 as bigint) << cast(floor(log2(degree)) as integer) as min_degree,
       (cast(1 as bigint) << (cast(floor(log2(degree)) as integer) + 1)) - 1
         as max_bucket_degree,
       count(*) as n_keywords, max(degree) as max_degree
from deg group by all"""


def related_articles(spark, data_dir):
    """The ten articles whose abstracts are most alike in keywords, for every article."""
    return related.related_articles(counts(spark, data_dir))


def article_topics(spark, data_dir):
    """Every article's mix of the topics that run through the abstracts, with their keywords."""
    return topics.article_topics(counts(spark, data_dir))


def multiword_keywords(spark, data_dir):
    """Neighbouring content words that belong together, with the strength of their bond."""
    return related.word_pairs(content_tokens(spark, data_dir))


MULTIWORD_KEYWORDS_SQL = f"""
with {STANDING}, {TOKENS}, {TAGGED}, {KEYWORD_COUNTS}
, pairs as (
  select a.token as first_word, b.token as second_word, (a.pmc, a.pmid, a.doi) as article
  from content a join content b on a.pmc = b.pmc and a.pmid = b.pmid and a.doi = b.doi
                                   and b.position = a.position + 1),
firsts as (select first_word, count(*) as n_first from pairs group by first_word),
seconds as (select second_word, count(*) as n_second from pairs group by second_word),
counted as (select first_word, second_word, count(*) as n_pairs, count(distinct article) as n_articles
            from pairs group by first_word, second_word having count(*) >= 5)
select first_word, second_word, n_pairs, n_articles,
       ln(n_pairs * (select count(*) from pairs) / (n_first * n_second)) as association
from counted join firsts using (first_word) join seconds using (second_word)
where n_pairs * (select count(*) from pairs) > n_first * n_second"""
