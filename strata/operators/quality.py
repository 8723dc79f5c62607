"""Generic data-quality checks.

Each check returns the offending rows (or a value listing for review) as a
DataFrame, so it can be shown, stored or counted.  Comparisons follow SQL's
three-valued logic: a comparison with NULL never reports a row unless the
check asks for NULLs explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any(conds: Sequence[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else out | c
    return out


def key_violations(df: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Keys that are NULL or occur more than once, with their row counts.

    NULL keys form one group.  The count is a map-side combined aggregation,
    so a hot key costs one partial row per task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where((F.col(count_name) > 1) | F.col(key).isNull())


def untrimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has leading or trailing spaces."""
    return df.where(_any([F.col(c) != F.trim(F.col(c)) for c in cols]))


def domain(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct values (or combinations) of ``cols``, NULL included."""
    return df.select(*cols).distinct()


def out_of_range(
    df: DataFrame, col: str, low=None, high=None, null_fails: bool = False
) -> DataFrame:
    """Rows whose ``col`` is below ``low`` or above ``high`` (bounds optional)."""
    c = F.col(col)
    conds = []
    if low is not None:
        conds.append(c < F.lit(low))
    if high is not None:
        conds.append(c > F.lit(high))
    if null_fails:
        conds.append(c.isNull())
    return df.where(_any(conds))


def misordered(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where, for any (first, later) pair, ``first`` lies after ``later``."""
    return df.where(_any([F.col(a) > F.col(b) for a, b in pairs]))


def amounts_agree(amount: Column, qty: Column, price: Column) -> Column:
    """Whether an amount is quantity x price, and none of the three is NULL, zero or negative."""
    # Where amount and quantity are positive and agree with the price, it is positive too.
    agree = (amount.cast("long") == qty.cast("long") * price.cast("long")) & (amount > 0) & (qty > 0)
    return F.coalesce(agree, F.lit(False))


def inconsistent_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) where amount != quantity x price,
    any is NULL, or any is not positive; sorted ascending, NULLs last."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return (
        df.where(~amounts_agree(a, q, p))
        .select(amount, qty, price)
        .distinct()
        .orderBy(a.asc_nulls_last(), q.asc_nulls_last(), p.asc_nulls_last())
    )


def bad_int_dates(df: DataFrame, col: str, low: int, high: int) -> DataFrame:
    """``yyyyMMdd`` integers that are not plausible: outside [low, high], which
    are two days of eight digits.  Shown as the raw value, with 0 as NULL; NULL
    inputs are not reported."""
    c = F.col(col)
    return df.where(~c.between(low, high)).select(F.nullif(c, F.lit(0)).alias(col))


def relationship_counts(
    name: str,
    child: DataFrame,
    child_col: str,
    parent: DataFrame,
    parent_col: str,
) -> DataFrame:
    """One row describing how ``child_col`` references ``parent_col``.

    Both sides are first reduced to distinct values with counts (map-side
    combined), so the join runs between two aggregates rather than between
    raw rows and a hot value costs one row.
    """
    child_counts = child.groupBy(F.col(child_col).alias("__v")).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    parent_counts = parent.groupBy(F.col(parent_col).alias("__p")).agg(
        F.count(F.lit(1)).alias("__copies")
    )
    parents = parent_counts.where(F.col("__p").isNotNull())
    matched = child_counts.join(parents, F.col("__v") == F.col("__p"), "left")
    child_side = matched.agg(
        F.sum("__rows").alias("child_rows"),
        F.sum(F.when(F.col("__v").isNotNull() & F.col("__p").isNull(), F.col("__rows"))).alias(
            "orphan_rows"
        ),
        F.sum(F.when(F.col("__v").isNull(), F.col("__rows"))).alias("null_rows"),
    )
    repeated = parents.agg(F.count_if(F.col("__copies") > 1)).scalar()
    return child_side.select(
        F.lit(name).alias("relationship"),
        F.coalesce(F.col("child_rows"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.col("null_rows"), F.lit(0)).cast("long").alias("null_rows"),
        repeated.cast("long").alias("repeated_parent_keys"),
    )
