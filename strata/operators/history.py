"""Row-selection and version-history operators.

``latest`` keeps the newest row per key (type 1 history); ``close_versions``
rebuilds inclusive validity ranges of versioned rows (type 2 history);
``current`` keeps the open-ended versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dimensional import lookup
from strata.sources.storage import materialize


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any business key is NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (a top-1 per group).

    Written as ``row_number() == 1`` so Spark plans a group limit on both
    sides of the shuffle: each map task forwards at most one row per key, so a
    key holding a large share of the rows does not overload one reducer.
    """
    rank = "__latest_rank"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def close_versions(
    df: DataFrame,
    key: str,
    start: str,
    ties: Sequence[str],
    out: str,
) -> DataFrame:
    """Add ``out``: the day before the next version's start, per ``key``.

    Versions of one key (NULL keys form one group) are ordered by ``start``
    ascending with NULL starts last, then by ``ties`` ascending, NULLs last.
    The last version, and any version followed by an undated one, stays open
    (NULL).  Tied starts give an end one day before the start.

    Equivalent to ``lead(start) - 1`` over a window per key, computed so that
    no task holds all versions of one key:

    - among versions sharing (key, start), only the last one in tie order
      looks past its own start; the last one is found with a ``max``
      aggregation (map-side combined) over the tie order plus a row id that
      tells identical rows apart;
    - the next start comes from a window over the *distinct* start dates of
      a key, which the calendar bounds whatever the number of versions;
    - rows are tagged with their row id once and written, so both branches
      see the same ids.
    """
    tagged = materialize(df.withColumn("__rid", F.monotonically_increasing_id()), "versions")
    k, s = F.col(key), F.col(start)
    # Tie order with NULLs last, then the row id.
    order = F.struct(*[x for t in ties for x in (F.col(t).isNull(), F.col(t))], F.col("__rid"))
    stats = (
        tagged.where(s.isNotNull())
        .groupBy(k.alias("__k"), s.alias("__s"))
        .agg(F.max(order).alias("__last"))
    )
    stats = stats.withColumn("__next", F.lead("__s").over(Window.partitionBy("__k").orderBy("__s")))
    joined = lookup(tagged, stats, k.eqNullSafe(F.col("__k")) & (s == F.col("__s")))
    end = (
        F.when(s.isNull(), F.lit(None).cast("date"))
        .when(order == F.col("__last"), F.date_sub(F.col("__next"), 1))
        .otherwise(F.date_sub(s, 1))
    )
    return joined.withColumn(out, end).drop("__k", "__s", "__last", "__next", "__rid")


def current(df: DataFrame, end: str) -> DataFrame:
    """Keep open-ended versions (``end`` is NULL); today's date is not consulted."""
    return df.where(F.col(end).isNull())


def valid_on(
    rows: DataFrame,
    row_key: str,
    row_date: str,
    versions: DataFrame,
    version_key: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left join each row to the versions of its key valid on its date.

    A version is valid on a day when ``start <= day`` and ``end`` is NULL or
    ``>= day``; NULL days and NULL starts never match, and a row without a
    valid version keeps one row with NULL version columns.

    Instead of comparing each row with every version of its key, versions are
    listed once per calendar month that their range touches and that occurs in
    ``rows`` (ranges that end before they start are empty and dropped), and
    joined on (key, month) before the exact date test.  A single row dated far
    from all others so adds one month, not every month up to it.  The candidates per row are then bounded by the versions
    valid within one month, and a key with many versions spreads over its
    months.  ``versions`` must not share column names with ``rows``.
    """
    # At most one value per month of the calendar.
    present = rows.agg(F.collect_set(F.trunc(F.col(row_date), "month"))).scalar()
    first, last = F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month")
    month = F.col("__month")
    spans = (
        versions.where(
            F.col(version_key).isNotNull()
            & F.col(start).isNotNull()
            & (F.col(end).isNull() | (F.col(end) >= F.col(start)))
        )
        .withColumn("__present", present)
        .withColumn("__month", F.explode("__present"))
        .where((month >= first) & (last.isNull() | (month <= last)))
        .drop("__present")
    )
    cond = (
        (F.col(row_key) == F.col(version_key))
        & (F.trunc(F.col(row_date), "month") == F.col("__month"))
        & (F.col(start) <= F.col(row_date))
        & (F.col(end).isNull() | (F.col(end) >= F.col(row_date)))
    )
    return lookup(rows, spans, cond).drop("__month")
