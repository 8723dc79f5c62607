"""Joins for dimensional modelling.

``lookup`` is the left outer equi-join used by the star schema: NULL keys never
match and repeated right-hand keys multiply rows.  A right side is broadcast
only after its row count has been checked against a bound; beyond the bound
the join is left to a shuffle join, where adaptive execution splits skewed
partitions (one product code can hold a tenth of all sales lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup side broadcast to every task: a row count and an estimated
# size in bytes (text counted at 64 bytes a value).
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024
_TEXT_BYTES = 64


_FIXED_BYTES = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def _row_bytes(df: DataFrame) -> int:
    return max(sum(_FIXED_BYTES.get(type(f.dataType), _TEXT_BYTES) for f in df.schema.fields), 1)


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_ROW_LIMIT,
    max_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Mark ``df`` for broadcast if its counted size is within the bounds.

    The count is a map-side combined aggregation that reads no columns it
    does not need, so one row per task reaches the final count.  Larger
    inputs are returned unchanged and joined by shuffle.
    """
    rows = df.count()
    if rows <= max_rows and rows * _row_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Column,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left outer join of ``left`` with ``right`` on ``on``.

    Every left row is kept; it is repeated once per matching right row and
    gets NULLs when none matches.
    """
    return left.join(bounded_broadcast(right, max_broadcast_rows), on, "left")
