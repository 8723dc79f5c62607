"""Tables made of immutable parts, so that a new version only writes what changed.

The rows of a table are dealt to named parts (a month of sales, a range of
product keys), each written to folders of its own that never change.  A version
of a table is a list of such folders.  The next version keeps the folders of
parts that stay as they are, so its cost follows the change, not the table,
and two versions can be compared by the folders that they do not share.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "__part"
# A part of more folders is written anew when rows are added to it.
MOST_FOLDERS = 20
# About so many rows share a range of keys.
RANGE_ROWS = 1_000_000
# So many files may be open in a task that writes the rows of many parts.
OPEN_FILES = 100

VERSION_SCHEMA = "table_name string, columns string, part string, folder string, rows long"


@dataclass(frozen=True)
class Piece:
    """Some rows of one part, in a folder."""

    part: str
    folder: str
    rows: int


@dataclass(frozen=True)
class Version:
    """A table as it stands after some run."""

    columns: T.StructType
    pieces: tuple[Piece, ...]

    @property
    def rows(self) -> int:
        return sum(piece.rows for piece in self.pieces)

    def read(self, spark: SparkSession, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of the table, or only of the named ``parts``."""
        wanted = None if parts is None else set(parts)
        folders = [p.folder for p in self.pieces if wanted is None or p.part in wanted]
        if not folders:
            return spark.createDataFrame([], self.columns)
        return spark.read.schema(self.columns).parquet(*folders)

    def without(self, parts: Iterable[str]) -> Version:
        gone = set(parts)
        return Version(self.columns, tuple(p for p in self.pieces if p.part not in gone))

    def plus(self, other: Version) -> Version:
        return Version(self.columns, self.pieces + other.pieces)

    def only(self, other: Version) -> Version:
        """The pieces that ``other`` does not share."""
        shared = {p.folder for p in other.pieces}
        return Version(self.columns, tuple(p for p in self.pieces if p.folder not in shared))

    def crowded(self) -> set[str]:
        """Parts in so many folders that they should be written anew."""
        return {part for part, n in Counter(p.part for p in self.pieces).items() if n >= MOST_FOLDERS}


@contextmanager
def open_files(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, a task that writes many parts keeps a file open for each,
    instead of sorting its rows by part, which may not fit in its memory."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_parts(rows: DataFrame, part: Column | str, folder: str, gather: bool = True) -> Version:
    """Write ``rows`` under ``folder``, dealt to the parts that ``part`` names.

    A part's name is text of letters, digits and ``-`` that starts with a
    letter.  Large parts are written by several tasks, small ones share a task.
    Without ``gather``, rows are not shuffled: each task writes a file for every
    part that it has rows of.  That suits large tables with few parts.
    """
    named = F.lit(part) if isinstance(part, str) else part
    dealt = rows.withColumn(_PART, named)
    if gather and not isinstance(part, str):
        dealt = dealt.hint("rebalance", _PART)
    dealt.write.mode("overwrite").partitionBy(_PART).parquet(folder)
    fields = T.StructType([*rows.schema.fields, T.StructField(_PART, T.StringType())])
    # Only the footers of the files are read for these counts.
    counts = rows.sparkSession.read.schema(fields).parquet(folder).groupBy(_PART).count().collect()
    pieces = sorted((r[_PART], f"{folder}/{_PART}={r[_PART]}", r["count"]) for r in counts)
    return Version(rows.schema, tuple(Piece(*p) for p in pieces))


def key_range(key: Column | str, ranges: int) -> Column:
    """The part of a row in a table that is dealt to ``ranges`` ranges of hashed keys."""
    key = F.col(key) if isinstance(key, str) else key
    number = F.pmod(F.xxhash64(key.cast("string")), F.lit(ranges))
    return F.concat(F.lit("r"), number.cast("string"), F.lit(f"-{ranges}"))


def ranges_of(version: Version) -> int:
    """In how many ranges of keys a table was first written, which its parts are named for."""
    return int(version.pieces[0].part.split("-")[1]) if version.pieces else 1


def part_names(rows: DataFrame, part: Column) -> set[str]:
    """The parts that ``rows`` fall into; their number is bounded by the parts of a table."""
    return {r[0] for r in rows.select(part).distinct().collect()}


def save_versions(spark: SparkSession, versions: dict[str, Version], folder: str) -> None:
    """Store the lists of folders of several tables together."""
    rows = []
    for name, version in versions.items():
        columns = version.columns.json()
        rows += [(name, columns, p.part, p.folder, p.rows) for p in version.pieces]
        if not version.pieces:
            rows.append((name, columns, None, None, 0))
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def load_versions(spark: SparkSession, folder: str) -> dict[str, Version]:
    found: dict[str, tuple[str, list[Piece]]] = {}
    for name, columns, *piece in spark.read.parquet(folder).collect():
        pieces = found.setdefault(name, (columns, []))[1]
        if piece[0] is not None:
            pieces.append(Piece(*piece))
    return {
        name: Version(T.StructType.fromJson(json.loads(columns)), tuple(pieces))
        for name, (columns, pieces) in found.items()
    }
