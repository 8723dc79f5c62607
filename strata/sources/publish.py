"""Publishing warehouse layers all-or-nothing, and the load audit.

A layer load writes every table of the layer into a new run folder
``<root>/<layer>/runs/<run_id>/<table>``, and a manifest of row counts once all
tables are written.  A run is published by adding one file to the pointer table
``<root>/_published``, with a row for each of its layers, so that a run over
several layers changes all of them at once.  Readers resolve the latest
published run of a layer, so a failed load leaves the published tables
untouched.  Published folders are never overwritten in place.

Every table write also appends one row to the audit table ``<root>/_audit``:
run, layer, table, rows, seconds, status, error and SQL state.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.sources.parts import load_versions

LAYERS = ("bronze", "silver", "gold")

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("sql_state", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())]
)

POINTER_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


@dataclass
class TableResult:
    table_name: str
    rows: int
    seconds: float
    status: str
    error: str | None = None
    sql_state: str | None = None


def run_folder(root: str, layer: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{layer}/runs/{run_id}"


def table_path(root: str, layer: str, run_id: str, table: str) -> str:
    return f"{run_folder(root, layer, run_id)}/{table}"


def versions_path(root: str, layer: str, run_id: str) -> str:
    """Where a run that shares parts of tables with others lists them."""
    return f"{run_folder(root, layer, run_id)}/_parts"


def write_table(df: DataFrame, path: str, name: str) -> TableResult:
    """Write ``df`` to ``path`` (replacing an unpublished attempt) and count its rows.

    The count reads the written Parquet files, where Spark takes row counts
    from the file footers instead of scanning the data again.
    """
    started = time.monotonic()
    try:
        df.write.mode("overwrite").parquet(path)
        rows = df.sparkSession.read.parquet(path).count()
        return TableResult(name, rows, time.monotonic() - started, "ok")
    except Exception as exc:
        return failed_table(name, started, exc)


def failed_table(name: str, started: float, exc: Exception) -> TableResult:
    """The result of a table whose planning or write, begun at ``started``, raised ``exc``."""
    state = getattr(exc, "getSqlState", lambda: None)()
    return TableResult(name, 0, time.monotonic() - started, "failed", str(exc), state)


def append_audit(
    spark: SparkSession, root: str, run_id: str, layer: str, results: list[TableResult]
) -> None:
    now = dt.datetime.now()
    rows = [
        (run_id, layer, r.table_name, r.rows, r.seconds, r.status, r.error, r.sql_state, now)
        for r in results
    ]
    spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/_audit"
    )


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/_audit")


def write_manifest(
    spark: SparkSession, root: str, layer: str, run_id: str, results: list[TableResult]
) -> None:
    """Mark a layer of a run as fully written."""
    manifest = [(r.table_name, r.rows) for r in results]
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{run_folder(root, layer, run_id)}/_manifest"
    )


def is_written(spark: SparkSession, root: str, layer: str, run_id: str) -> bool:
    """Whether every table of the run's layer has been written."""
    try:
        return not manifest(spark, root, layer, run_id).isEmpty()
    except AnalysisException:
        return False


def publish(spark: SparkSession, root: str, layers: Iterable[str], run_id: str) -> None:
    """Point all ``layers`` at a written run, in one step."""
    # Universal time, since local clocks are set back once a year.
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    pointer = [(layer, run_id, now) for layer in layers]
    spark.createDataFrame(pointer, POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/_published"
    )


def published_runs(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/_published")
    except AnalysisException:
        return None


def is_published(spark: SparkSession, root: str, layer: str, run_id: str) -> bool:
    runs = published_runs(spark, root)
    if runs is None:
        return False
    return runs.where((F.col("layer") == layer) & (F.col("run_id") == run_id)).limit(1).count() > 0


def current_run(spark: SparkSession, root: str, layer: str) -> str | None:
    """The most recently published run of ``layer``."""
    runs = published_runs(spark, root)
    if runs is None:
        return None
    row = (
        runs.where(F.col("layer") == layer)
        .orderBy(F.col("published_at").desc(), F.col("run_id").desc())
        .select("run_id")
        .first()
    )
    return row[0] if row else None


def manifest(spark: SparkSession, root: str, layer: str, run_id: str) -> DataFrame:
    return spark.read.parquet(f"{run_folder(root, layer, run_id)}/_manifest")


def read_layer(
    spark: SparkSession, root: str, layer: str, tables, run_id: str | None = None
) -> dict[str, DataFrame]:
    """The tables of a published run (the current one by default)."""
    run_id = run_id or current_run(spark, root, layer)
    if run_id is None:
        raise ValueError(f"no published {layer} run under {root}")
    try:
        shared = load_versions(spark, versions_path(root, layer, run_id))
        return {t: shared[t].read(spark) for t in tables}
    except AnalysisException:
        pass  # The run has all of its tables to itself.
    return {t: spark.read.parquet(table_path(root, layer, run_id, t)) for t in tables}


def register_layer(
    spark: SparkSession, root: str, layer: str, tables, run_id: str, catalog: str
) -> None:
    """Point the catalog tables ``<catalog>_<layer>.<table>`` at a published run.

    A table of that name that does not lie under ``root`` belongs to someone
    else and is an error; no table is ever dropped.  A view stays as it
    is, since it follows the tables it reads.  Repeating the call changes nothing.
    """
    database = f"{catalog}_{layer}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for t in tables:
        name, path = f"{database}.{t}", table_path(root, layer, run_id, t)
        if not spark.catalog.tableExists(name):
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
            continue
        if spark.catalog.getTable(name).tableType == "VIEW":
            continue
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        current = described.data_type.removeprefix("file:") if described else ""
        if not current.startswith(f"{root.rstrip('/')}/".removeprefix("file:")):
            raise ValueError(f"{name} exists and is not a table of the warehouse at {root}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
