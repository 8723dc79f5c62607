"""Delivered CSV feed lines: split, validate and type them.

Deliveries arrive as text lines (``file_name``, ``line_no``, ``received_at``,
``line``).  A file's feed is the first two segments of its name
(``source_crm/sales_details/2024-01-07/batch_1.csv`` -> ``source_crm/sales_details``)
and its first line is a header.  Each other line gets a status:

- ``field_count``: the number of fields differs from the feed's column count
  (a blank line counts as one field);
- ``bad_value``: a non-NULL integer or date field does not convert;
- ``too_long``: a field exceeds the 50-character text limit;
- ``ok``: the line converts to a row of the feed's bronze table.

Fields are comma-separated; a field starting with a double quote is quoted
and ``""`` inside it stands for one quote; an unquoted empty field is NULL.
Everything is built from Spark SQL string functions, so parsing runs inside
the scan's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import BRONZE, DELIVERED_FEEDS, TEXT_LIMIT

# No field can hold this text, so that only unquoted empty fields are NULL.
_NO_NULL_TEXT = "\x00"
_CORRUPT = "corrupt"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

STATUS_OK = "ok"


def feed_of(file_name: Column) -> Column:
    """The feed of a delivered file: its name up to the second '/'."""
    return F.substring_index(file_name, "/", 2)


def split_fields(line: Column, count: int) -> Column:
    """The ``count`` fields of one CSV line as strings (NULL for unquoted empty).

    NULL if the line has another number of fields; a blank line has one.
    """
    names = [f"f{i}" for i in range(count)]
    schema = ", ".join(f"{n} string" for n in [*names, _CORRUPT])
    options = {"escape": '"', "nullValue": _NO_NULL_TEXT, "columnNameOfCorruptRecord": _CORRUPT}
    # Inside a lambda the parsed row is one value, however many fields are read from it.
    fields = F.transform(
        F.array(F.from_csv(line, schema, options)),
        lambda row: F.when(row[_CORRUPT].isNull(), F.array(*(row[n] for n in names))),
    )
    blank = F.lit(None) if count > 1 else F.array(F.lit(None).cast("string"))
    return F.when(F.trim(line) == "", blank).otherwise(F.get(fields, F.lit(0)))


def _converts(value: Column, kind: T.DataType) -> Column:
    """True when a non-NULL field converts to ``kind`` (NULL fields always pass)."""
    if isinstance(kind, (T.LongType, T.IntegerType)):
        target = "bigint" if isinstance(kind, T.LongType) else "int"
        ok = value.rlike(INTEGER_PATTERN) & F.trim(value).try_cast(target).isNotNull()
    elif isinstance(kind, T.DateType):
        ok = value.rlike(DATE_PATTERN) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    else:
        return F.lit(True)
    return value.isNull() | ok


def _typed(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.LongType):
        return F.trim(value).try_cast("bigint")
    if isinstance(kind, T.IntegerType):
        return F.trim(value).try_cast("int")
    if isinstance(kind, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    return value


def _feed_status(fields: Column, schema: T.StructType) -> Column:
    n = len(schema.fields)
    values = [F.get(fields, i) for i in range(n)]
    converts = F.lit(True)
    for v, field in zip(values, schema.fields):
        converts = converts & _converts(v, field.dataType)
    too_long = F.exists(fields, lambda f: F.coalesce(F.length(f) > TEXT_LIMIT, F.lit(False)))
    return (
        F.when(fields.isNull(), "field_count")
        .when(~converts, "bad_value")
        .when(too_long, "too_long")
        .otherwise(STATUS_OK)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not headers) with their feed, fields and status.

    Lines of unknown feeds get status ``unknown_feed``.
    """
    return with_status(lines.where(F.col("line_no") > 1))


def with_status(lines: DataFrame) -> DataFrame:
    """Add feed, fields and status to every line (headers included)."""
    feed = feed_of(F.col("file_name"))
    fields = F.coalesce(
        *(
            F.when(F.col("feed") == name, split_fields(F.col("line"), len(BRONZE[table].fields)))
            for name, table in DELIVERED_FEEDS.items()
        )
    )
    status = None
    for name, table in DELIVERED_FEEDS.items():
        s = _feed_status(F.col("fields"), BRONZE[table])
        status = F.when(F.col("feed") == name, s) if status is None else status.when(
            F.col("feed") == name, s
        )
    status = status.otherwise("unknown_feed")
    return lines.withColumn("feed", feed).withColumn("fields", fields).withColumn("status", status)


def feed_rows(parsed: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The good lines of one feed as typed rows of its bronze table.

    ``keep`` names columns of ``parsed`` (such as ``file_name`` or ``line``)
    to carry along in front of the table's columns.
    """
    schema = BRONZE[DELIVERED_FEEDS[feed]]
    good = parsed.where((F.col("feed") == feed) & (F.col("status") == STATUS_OK))
    cols = [
        _typed(F.get(F.col("fields"), i), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return good.select(*[F.col(k) for k in keep], *cols)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines with their status, for the quarantine table."""
    return parsed.where(F.col("status") != STATUS_OK).select(
        "file_name", "line_no", "received_at", "feed", "status", "line"
    )
