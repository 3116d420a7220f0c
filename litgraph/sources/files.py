"""Readers for inputs as they are delivered: XML folders, SequenceFiles, exports.

Each returns the same columns as the stored table of that input, so every job
that takes the table also takes these.  Executors read the files; nothing
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S


def xml_folder(spark: SparkSession, path: str, pattern: str = "*.{xml,nxml}") -> DataFrame:
    """Article files below ``path``, at any depth, whose names match ``pattern``.

    The journal is the name of the folder that holds the file, and the time
    of receipt is the file's modification time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", F.element_at(F.split("path", "/"), -2).alias("journal"),
                        F.col("modificationTime").alias("received_at"), "length", "content")


def xml_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Article files packed into a Hadoop SequenceFile of (path, bytes).

    The format keeps neither journal nor time of receipt, so both are null.
    DataFrames have no reader for it, hence the RDD.
    """
    packed = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(
        packed.map(lambda kv: (kv[0], None, None, len(kv[1]), kv[1])), S.ARTICLE_FILES)


def graphson_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a GraphSON text export, at any depth below ``path``.

    ``line_id`` grows with the position in a file; which of two files comes
    first is up to the scan.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"),
                        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
