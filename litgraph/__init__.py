"""litgraph: turn a corpus of scholarly articles into a property graph on Spark.

The graph has three vertex labels (article, author, keyword) and two edge
labels (author -wrote-> article, keyword -present_in-> article).  Every step
is a DataFrame transformation, so the same code runs on a laptop and on a
large cluster:

* ``sources``    read raw XML files, parsed records, GraphSON lines and JSON
                 edge lists with explicit schemas, and write the results.
* ``functions``  column-level helpers: Unicode trimming, tokenising, ids.
* ``operators``  DataFrame -> DataFrame building blocks (records, keywords,
                 graph tables, GraphSON, integrity checks, lookups, network
                 analysis, approximate statistics).
* ``plans``      whole jobs of the form ``job(spark, data_dir)`` that read
                 the input tables from a folder and return a result.
* ``streaming``  Structured Streaming versions of the ingest jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
