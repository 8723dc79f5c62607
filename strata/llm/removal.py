"""Removal of documents that an operator has decided against."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.dimensional import bounded_broadcast
from strata.sources.storage import materialize


def without(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``rejected``; rows without an id stay.

    A short list of ids is sent to every task, so the texts are not shuffled.
    """
    ids = materialize(rejected.select(id_col).distinct(), "rejected")
    return docs.join(bounded_broadcast(ids), id_col, "left_anti").select(docs.columns)
