"""Scratch storage and reading of source tables.

Intermediate results that must not be recomputed (numbered rows, iteration
state, staged loads) are written as Parquet under the session's shared
checkpoint folder (``spark.checkpoint.dir``).  A cluster must name that folder;
only a local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    In local mode with no checkpoint folder configured, a fresh temporary
    folder is created and registered as the checkpoint folder.  On a cluster
    the setting is required, since a machine-local folder would not be seen by
    the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


# Scratch folders this process has made and not yet removed.
_made: set[str] = set()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the work root."""
    path = f"{work_root(spark)}/strata/{label}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def discard(spark: SparkSession, *paths: str) -> None:
    """Remove scratch folders that this process made; any other path is left alone."""
    for path in paths:
        if path in _made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            _made.discard(path)


def clear_scratch(spark: SparkSession) -> None:
    """Remove every scratch folder of this process, once no result that reads them is needed."""
    discard(spark, *list(_made))


def write_scratch(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``materialize`` that also returns the folder, for callers that ``discard`` it."""
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to scratch Parquet and read it back.

    Used where a result feeds several branches of a plan that must see the
    same rows (for instance counts and offsets of numbered rows), and to cut
    long lineages.  The write is a normal Spark job, so a lost executor only
    reruns its own tasks.
    """
    return write_scratch(df, label)[0]


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
