"""Column profiles of raw tables, to look at before cleaning rules are written."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketches of 2^14 registers estimate distinct values with a standard error of 0.8%.
_SKETCH_SIZE = 14


def _column_profile(name: str, kind: T.DataType) -> Column:
    """All measures of one column as a struct of aggregates."""
    value = F.col(name)
    blank = padded = F.lit(0).cast("long")
    if isinstance(kind, T.StringType):
        is_blank = F.trim(value) == ""
        blank = F.count_if(is_blank)
        padded = F.count_if(~is_blank & (F.trim(value) != value))
    # Sketches take numbers; hashing also lets empty text count as a value.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_SIZE))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("nulls"),
        blank.alias("blank"),
        padded.alias("padded"),
        F.coalesce(distinct, F.lit(0)).cast("long").alias("distinct_values"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
    )


def feed_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of every table: how full, how varied, from what to what.

    ``blank`` counts text that is empty or only spaces, ``padded`` other text
    with an outer space; both are 0 for other types.  ``distinct_values`` is an
    estimate within 5%, all else is exact.  A table without rows gives counts
    of 0 and NULL bounds.  Each table is read once, in one aggregation that is
    combined before it is shuffled.
    """
    parts = [
        table.agg(F.array(*[_column_profile(f.name, f.dataType) for f in table.schema]).alias("__columns"))
        .select(F.lit(name).alias("table_name"), F.inline("__columns"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
