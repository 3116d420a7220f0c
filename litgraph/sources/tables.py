"""Readers for the stored input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..session import table_path

SCHEMAS = {
    "article_files": S.ARTICLE_FILES,
    "article_records": S.ARTICLE_RECORDS,
    "graphson_lines": S.GRAPHSON_LINES,
    "authorship_json": S.AUTHORSHIP_JSON,
    "tag_lexicon": S.TAG_LEXICON,
    "tagged_tokens": S.TAGGED_TOKENS,
    "lookup_probes": S.LOOKUP_PROBES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan as usual, so a
    job that needs two columns of a wide table reads only those two.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def article_records(spark, data_dir):
    return read_table(spark, data_dir, "article_records")


def article_files(spark, data_dir):
    return read_table(spark, data_dir, "article_files")


def graphson_lines(spark, data_dir):
    return read_table(spark, data_dir, "graphson_lines")


def authorship_json(spark, data_dir):
    return read_table(spark, data_dir, "authorship_json")


def tag_lexicon(spark, data_dir):
    return read_table(spark, data_dir, "tag_lexicon")


def tagged_tokens(spark, data_dir):
    return read_table(spark, data_dir, "tagged_tokens")


def lookup_probes(spark, data_dir):
    return read_table(spark, data_dir, "lookup_probes")
