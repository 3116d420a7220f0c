"""Explicit schemas of every input and stored table.

Nothing is inferred: a scan with a declared schema costs no extra pass over
the data and cannot drift when a file holds unexpected values.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()

AUTHOR_ENTRY = StructType([
    StructField("sur_name", S),
    StructField("given_names", ArrayType(S)),
    StructField("aff_ref", S),
])

AFFILIATION_ENTRY = StructType([
    StructField("aff_id", S),
    StructField("aff_text", S),
])

# Parsed article records as saved by an earlier parse.
ARTICLE_RECORDS = StructType([
    StructField("source_key", S),
    StructField("pmid", S),
    StructField("pmc", S),
    StructField("doi", S),
    StructField("full_title", S),
    StructField("publication_year", S),
    StructField("abstract", S),
    StructField("authors", ArrayType(AUTHOR_ENTRY)),
    StructField("affiliations", ArrayType(AFFILIATION_ENTRY)),
])

# Parsed records produced from XML; ``path`` is the source key.
PARSED_ARTICLES = StructType(
    [StructField("path", S)] + ARTICLE_RECORDS.fields[1:])

# Raw article XML files as delivered, with their manifest fields.
ARTICLE_FILES = StructType([
    StructField("path", S),
    StructField("journal", S),
    StructField("received_at", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

GRAPHSON_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file", S),
    StructField("line", S),
])

AUTHORSHIP_JSON = StructType([
    StructField("line_id", LongType()),
    StructField("batch", S),
    StructField("json", S),
])

TAG_LEXICON = StructType([
    StructField("word", S),
    StructField("tag", S),
    StructField("pos", S),
    StructField("is_stop", BooleanType()),
])

TAGGED_TOKENS = StructType([
    StructField("sentence_id", LongType()),
    StructField("position", IntegerType()),
    StructField("token", S),
    StructField("tag", S),
    StructField("pos", S),
])

LOOKUP_PROBES = StructType([
    StructField("probe_id", LongType()),
    StructField("label", S),
    StructField("sur_name", S),
    StructField("first_name", S),
    StructField("affiliation", S),
    StructField("keyword", S),
    StructField("tag", S),
    StructField("pmc", S),
    StructField("pmid", S),
    StructField("doi", S),
    StructField("title_terms", S),
])

# One GraphSON vertex document.  Property values and edge weights are read
# as strings so that both ``3`` and ``"3"`` are accepted; the JSON reader
# keeps the raw text of a non-string value in a string field.
GRAPHSON_EDGE = StructType([
    StructField("id", S),
    StructField("inV", S),
    StructField("outV", S),
    StructField("properties", MapType(S, S)),
])

GRAPHSON_PROPERTY = StructType([
    StructField("id", S),
    StructField("value", S),
])

GRAPHSON_DOCUMENT = StructType([
    StructField("id", S),
    StructField("label", S),
    StructField("outE", MapType(S, ArrayType(GRAPHSON_EDGE))),
    StructField("inE", MapType(S, ArrayType(GRAPHSON_EDGE))),
    StructField("properties", MapType(S, ArrayType(GRAPHSON_PROPERTY))),
])

# One line of the precursor JSON edge list.  ``priority`` is read as text
# so a number and digit text both survive.
AUTHORSHIP_LINE = StructType([
    StructField("sur_name", S),
    StructField("first_name", S),
    StructField("affiliation", S),
    StructField("priority", S),
    StructField("pmid", S),
    StructField("pmc", S),
    StructField("doi", S),
    StructField("full_title", S),
    StructField("publication_year", S),
])

ARTICLE_KEY = ["pmc", "pmid", "doi"]
ARTICLE_FIELDS = ["pmc", "pmid", "doi", "full_title", "publication_year"]
AUTHOR_KEY = ["first_name", "sur_name"]
KEYWORD_KEY = ["keyword", "tag"]
