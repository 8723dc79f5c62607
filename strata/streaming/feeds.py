"""Structured Streaming jobs over delivered feed lines.

Every job reads ``feed_lines`` as a stream, keeps its progress in a
checkpoint folder and writes each micro-batch idempotently: a batch's output
goes to ``<out>/.../batch=<id>`` and replaces whatever an interrupted attempt
of the same batch left there, so a restart from the checkpoint neither loses
nor duplicates rows.  Per-batch outputs are partial aggregates, combined by
a final aggregation when the result is read.

- :func:`ingest_sales`: cleaned sales rows, one per good delivered line
  (Spark's exactly-once file sink);
- :func:`daily_revenue`: on-time revenue per order date, with late lines
  counted separately and re-sent lines ignored;
- :func:`arrival_monitor`: files, data lines and bad lines per feed and
  arrival hour;
- :func:`resend_detection`: data lines repeating an earlier line of the same
  feed, with the first copy.

Lines are assumed to arrive in ``received_at`` order; within one
micro-batch, "earlier" is decided by (received_at, file_name, line_no).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.plans import silver
from strata.sources import feeds
from strata.sources.schemas import FEED_LINES

SALES_FEED = "source_crm/sales_details"
ALLOWED_LATENESS_DAYS = 7


def read_feed_lines(spark: SparkSession, folder: str, pattern: str = "feed_lines*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream of the Parquet tables in ``folder`` matching ``pattern``.

    A table is a single file or a folder of files.
    """
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream may start from a single file only where its path is a pattern, hence the braces.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# -- sales ingest -------------------------------------------------------------


def clean_sales_lines(lines: DataFrame) -> DataFrame:
    """Good sales lines with their delivery columns and the silver sales columns."""
    parsed = feeds.parse_lines(lines)
    rows = feeds.feed_rows(parsed, SALES_FEED, keep=("file_name", "line_no", "received_at"))
    return rows.select(
        "file_name", "line_no", "received_at", *silver.sales_columns(strict=False)
    )


def ingest_sales(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Stream good delivered sales lines, cleaned, into the Parquet table ``out``.

    Bad lines and headers give no row; a re-sent line gives one row per
    delivered copy.  The file sink commits each batch exactly once.
    """
    query = (
        clean_sales_lines(lines)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def quarantine_lines(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Stream every bad delivered line, with its status, into ``out``."""
    query = (
        feeds.quarantine(feeds.parse_lines(lines))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- first copies of line texts ---------------------------------------------------


def _arrival_order() -> Column:
    return F.struct(F.col("received_at"), F.col("file_name"), F.col("line_no"))


def _first_copies(batch: DataFrame, keys: list[str], seen: DataFrame | None) -> DataFrame:
    """The earliest copy per key in ``batch`` that no earlier batch has seen.

    The minimum is a map-side combined aggregation, so a text delivered many
    times costs one partial row per task.
    """
    firsts = batch.groupBy(*keys).agg(F.min(_arrival_order()).alias("first"))
    if seen is not None:
        firsts = firsts.join(seen.select(*keys).distinct(), keys, "left_anti")
    return firsts


# -- daily revenue --------------------------------------------------------------


def order_month(day: str) -> Column:
    """The month of an order date as a folder name."""
    return F.date_format(day, "'m'yyyy-MM").alias("month")


def daily_sales_lines(batch: DataFrame) -> DataFrame:
    """The good sales lines of a batch that have an order date, cleaned."""
    keep = ("file_name", "line_no", "received_at", "line")
    rows = feeds.feed_rows(feeds.parse_lines(batch), SALES_FEED, keep=keep)
    return rows.select(*keep, *silver.sales_columns(strict=False)).where("sls_order_dt is not null")


def daily_revenue_batch(rows: DataFrame, seen: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Partial daily revenue of one batch of sales lines, and the line texts it saw first."""
    firsts = _first_copies(rows, ["line"], seen)
    counted = rows.join(firsts, "line").where(_arrival_order() == F.col("first"))
    on_time = F.col("received_at") < _closes(F.col("sls_order_dt"))
    partial = counted.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count_if(on_time).alias("lines"),
        F.sum(F.when(on_time, F.col("sls_sales"))).alias("revenue"),
        F.count_if(~on_time).alias("late_lines"),
        F.max("received_at").alias("latest_arrival"),
    )
    return partial, counted.select("line", order_month("sls_order_dt"))


def _closes(day: Column) -> Column:
    """When the lateness allowance of a day ends."""
    return F.date_add(day, ALLOWED_LATENESS_DAYS + 1).cast("timestamp_ntz")


def _closed_days(partials: DataFrame, emitted: DataFrame | None) -> DataFrame:
    """Days whose allowance has passed by the latest arrival and that were not emitted before."""
    latest = partials.agg(F.max("latest_arrival")).scalar()
    due = partials.where(_closes(F.col("order_date")) <= latest)
    if emitted is not None:
        due = due.join(emitted, "order_date", "left_anti")
    return due.groupBy("order_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("revenue").cast("long").alias("revenue"),
        F.max("latest_arrival").alias("latest_arrival"),
    )


def run_daily_revenue(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Stream the revenue of each order date into ``out``.

    A day's lines and revenue go to ``<out>/emitted`` once, in the batch in
    which its allowance ends.  What arrives later for it only counts as late.
    Line texts are kept by the month of their order date, and a batch reads
    those of its own months only.
    """
    spark = lines.sparkSession

    def earlier(part: str, batch_id: int) -> DataFrame | None:
        found = _read(spark, f"{out}/{part}")
        return None if found is None else found.where(F.col("batch") < batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sales = daily_sales_lines(batch).persist()
        months = [r[0] for r in sales.select(order_month("sls_order_dt")).distinct().collect()]
        seen = earlier("seen", batch_id)
        if seen is not None:
            seen = seen.where(F.col("month").isin(months))
        partial, firsts = daily_revenue_batch(sales, seen)
        firsts.write.mode("overwrite").partitionBy("month").parquet(f"{out}/seen/batch={batch_id}")
        partial.write.mode("overwrite").parquet(f"{out}/partials/batch={batch_id}")
        sales.unpersist()
        so_far = spark.read.parquet(f"{out}/partials").where(F.col("batch") <= batch_id)
        closed = _closed_days(so_far, earlier("emitted", batch_id))
        closed.write.mode("overwrite").parquet(f"{out}/emitted/batch={batch_id}")

    _run(lines, checkpoint, handle)


def daily_revenue(spark: SparkSession, out: str, final_only: bool = False) -> DataFrame:
    """Daily revenue: emitted days as they were emitted, with all late lines so
    far, and the days that are still open.  With ``final_only``, only the former."""
    partials = spark.read.parquet(f"{out}/partials")
    late = partials.groupBy("order_date").agg(
        F.sum("lines").cast("long").alias("open_lines"),
        F.sum("revenue").cast("long").alias("open_revenue"),
        F.sum("late_lines").cast("long").alias("late_lines"),
    )
    emitted = spark.read.parquet(f"{out}/emitted").select("order_date", "lines", "revenue", F.lit(True).alias("closed"))
    return late.join(emitted, "order_date", "inner" if final_only else "left").select(
        "order_date",
        F.coalesce("lines", "open_lines").alias("lines"),
        F.when(F.col("closed"), F.col("revenue")).otherwise(F.col("open_revenue")).alias("revenue"),
        "late_lines",
    )


# -- arrival monitor ------------------------------------------------------------


def hour_of(ts: Column) -> Column:
    """The clock hour containing a zone-less timestamp."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def arrival_batch(batch: DataFrame) -> DataFrame:
    """Per feed, arrival hour and file: data lines and bad lines of one batch."""
    data = F.col("line_no") > 1
    return feeds.with_status(batch).groupBy(
        F.col("feed"),
        hour_of(F.col("received_at")).alias("window_start"),
        F.col("file_name"),
    ).agg(
        F.count_if(data).alias("data_lines"),
        F.count_if(data & (F.col("status") != feeds.STATUS_OK)).alias("bad_lines"),
    )


def run_arrival_monitor(lines: DataFrame, out: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        arrival_batch(batch).write.mode("overwrite").parquet(f"{out}/partials/batch={batch_id}")

    _run(lines, checkpoint, handle)


def arrival_monitor(spark: SparkSession, out: str) -> DataFrame:
    partials = spark.read.parquet(f"{out}/partials")
    return partials.groupBy("feed", "window_start").agg(
        F.count_distinct("file_name").cast("long").alias("files"),
        F.sum("data_lines").cast("long").alias("data_lines"),
        F.sum("bad_lines").cast("long").alias("bad_lines"),
    )


# -- resend detection -----------------------------------------------------------


def resend_batch(batch: DataFrame, seen: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Repeated data lines of one batch and the (feed, text) first copies it adds."""
    data = batch.where((F.col("line_no") > 1) & (F.col("line") != "")).withColumn(
        "feed", feeds.feed_of(F.col("file_name"))
    )
    new_firsts = _first_copies(data, ["feed", "line"], seen).select(
        "feed",
        "line",
        F.col("first.file_name").alias("first_file_name"),
        F.col("first.line_no").alias("first_line_no"),
    )
    known = new_firsts
    if seen is not None:
        known = seen.select("feed", "line", "first_file_name", "first_line_no").unionByName(
            new_firsts
        )
    repeats = data.join(known, ["feed", "line"]).where(
        (F.col("file_name") != F.col("first_file_name"))
        | (F.col("line_no") != F.col("first_line_no"))
    )
    return (
        repeats.select("file_name", "line_no", "first_file_name", "first_line_no"),
        new_firsts,
    )


def run_resend_detection(lines: DataFrame, out: str, checkpoint: str) -> None:
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = _read(spark, f"{out}/firsts")
        if seen is not None:
            seen = seen.where(F.col("batch") < batch_id)
        repeats, firsts = resend_batch(batch, seen)
        firsts.write.mode("overwrite").parquet(f"{out}/firsts/batch={batch_id}")
        repeats.write.mode("overwrite").parquet(f"{out}/repeats/batch={batch_id}")

    _run(lines, checkpoint, handle)


def resent_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/repeats").drop("batch")
