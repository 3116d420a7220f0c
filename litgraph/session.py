"""Session helpers: where jobs keep the tables they write.

Jobs that store tables (edge tables, quarantines, stores, checkpoints) write
them below one shared folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it must be visible to every executor.  Only a
local session without that setting gets a fresh folder under the system
temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a new temporary folder is made and registered as the
    checkpoint folder; a cluster session without the setting is an error,
    because a machine-local folder is not shared between executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="litgraph-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the work root for one job run."""
    root = work_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    sep = "" if data_dir.endswith("/") else "/"
    return f"{data_dir}{sep}{name}.parquet"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written to ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def stager(spark: SparkSession, root: str):
    """A ``stage(df, name)`` function writing Parquet below ``root``.

    Each staged result is written once and read back with its schema, which
    cuts the lineage and lets several later steps share it.  Ids are hashes in hex,
    which only a codec with entropy coding makes smaller, hence zstd.
    """
    def stage(df, name):
        path = f"{root}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return stage


class Keeper:
    """Persists the DataFrames a multi-output job reuses, and releases them.

    ``keep(df)`` persists ``df`` (memory, spilling to disk) and returns it;
    ``release()`` unpersists everything kept.  A lost executor only costs
    recomputing the lost blocks from their lineage.
    """

    def __init__(self):
        self._kept = []

    def __call__(self, df):
        from pyspark import StorageLevel
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(df)
        return df

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept = []


def spread(df, keys=()):
    """Repartition a scan that has fewer partitions than the cluster has cores.

    Heavy per-row work (parsing, tokenising) runs one task per partition.  A
    large table arrives in many splits and is returned as is; a table stored
    as one or two files would otherwise be processed by one or two tasks.
    With ``keys`` the rows are hash-partitioned by them, which later
    aggregations and windows on the same keys can reuse.  Use it on scans only:
    counting the partitions of a shuffled result runs its shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
