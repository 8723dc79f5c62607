"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before kept, and the folder of the other tables.  All but the
last return documents with all their columns; the last returns the pieces of
the packed sequences with their token ids.  Laid side by side in the order of
``offset``, the pieces of a ``sequence_id`` are one training sequence.

NULL and empty texts are judged by the quality model like any other; of those
that it keeps, one stays, as of all equal texts.  Rows repeated with one id
stay or go together.  Without documents there are no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import benchmark_matches
from strata.llm.exact import exact_duplicates
from strata.llm.near import near_duplicates
from strata.llm.packing import packed_pieces
from strata.llm.quality import score_quality
from strata.llm.removal import without
from strata.sources.storage import materialize, read_source


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model, fitted on the labels, rejects."""
    scored = score_quality(docs, read_source(spark, folder, "labels"))
    return without(docs, scored.where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their five-word runs."""
    found = near_duplicates(docs, size=5, percent=80)
    return without(docs, found.where("id <> component").select(F.col("id").alias("doc_id")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that share ten words in a row with a benchmark text."""
    found = benchmark_matches(docs, read_source(spark, folder, "benchmark"))
    return without(docs, found.where("n_hit > 0").select(F.col("id").alias("doc_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences; ``ids`` are little-endian 32-bit numbers."""
    return packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_source(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
