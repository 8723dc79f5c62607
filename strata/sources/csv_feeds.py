"""Reading the six CRM and ERP CSV feed files into typed bronze rows.

A feed file has one header line and binds columns by position.  An unquoted
empty field is NULL and ``""`` is an empty string; fields holding commas or
quotes are quoted with doubled quotes inside; integers may be padded with
spaces; dates are ISO ``yyyy-MM-dd``.  Any field that does not convert to its
column type, any text over 50 characters and any line with the wrong number
of fields fails the read, so one bad row fails the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import TEXT_LIMIT

# Marker no feed contains; it stands for NULL so that an unquoted empty field
# (read as NULL) can be told apart from a quoted empty string.
_NULL_MARKER = "\u0000<null>\u0000"


def _checked(value: Column, field: T.StructField) -> Column:
    kind = field.dataType
    if isinstance(kind, T.LongType):
        typed = F.trim(value).try_cast("bigint")
    elif isinstance(kind, T.IntegerType):
        typed = F.trim(value).try_cast("int")
    elif isinstance(kind, T.DateType):
        typed = F.try_to_date(value, "yyyy-MM-dd")
    else:
        too_long = F.length(value) > TEXT_LIMIT
        return F.when(
            too_long,
            F.raise_error(
                F.concat(F.lit(f"{field.name}: text over {TEXT_LIMIT} characters: "), value)
            ).cast("string"),
        ).otherwise(value)
    # The value is converted once; only what does not convert reaches the error.
    message = F.concat(F.lit(f"{field.name}: not a {kind.simpleString()}: "), value)
    return F.coalesce(typed, F.when(value.isNotNull(), F.raise_error(message).cast(kind)))


def read_feed(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False
) -> DataFrame:
    """Read one feed file (or folder of files) into ``schema``.

    ``multiline`` allows quoted line breaks but stops Spark from splitting a
    large file across tasks, so it is off by default.
    """
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(text)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("enforceSchema", True)
        .csv(path)
    )
    return raw.select(*[_checked(F.col(f.name), f).alias(f.name) for f in schema.fields])
