"""Connected components of links between nodes whose ids are hashes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir, stager


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (its least node) for every node of ``links`` (a, b).

    Each pass lets every node follow its least neighbour, and then links only
    what the followed nodes still have in common.  As ids are hashes, a pass
    leaves a fraction of the nodes, also on long chains, so the number of passes
    grows with the logarithm of their number.  Null ends are ignored; repeated
    links and links of a node with itself do no harm.
    """
    spark = links.sparkSession
    stage = stager(spark, fresh_dir(spark, "components"))
    links = stage(links.select("a", "b").where("a is not null and b is not null"), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = None
    for turn in count():
        follows = stage(both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.least("a", "b")).alias("next")), f"follows_{turn}")
        if found is None:
            found = follows.withColumnRenamed("next", "component")
        else:
            found = stage(found.join(follows.withColumnRenamed("node", "component"), "component",
                                     "left").select("node", F.coalesce("next", "component")
                                                    .alias("component")), f"found_{turn}")
        start, end = (follows.select(F.col("node").alias(c), F.col("next").alias(f"next_{c}"))
                      for c in "ab")
        both = stage(both.join(start, "a").join(end, "b").where("next_a <> next_b").select(
            F.col("next_a").alias("a"), F.col("next_b").alias("b")).distinct(), f"links_{turn}")
        if both.isEmpty():
            return found
