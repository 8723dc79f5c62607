"""Document quality by regularised quadratic discriminant analysis.

Every text gives a dozen statistics of its characters and words, transformed
to be roughly normal.  Each class of labelled documents is described by the
mean and the covariance of its statistics.  A class covariance is shrunk
towards the pooled variances, which keeps it invertible when a class is small
or a statistic constant.  A document's score compares the two log-densities,
which come from the Mahalanobis distances under each class's Cholesky factor.
The level where the classes part is the one with the fewest errors among the
labelled documents, since short texts stray further than a normal density allows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import materialize, read_source

SHRINKAGE = 0.1
# Steps in which the level between the classes is sought, and how far from even odds.
LEVEL_STEP, LEVEL_REACH = 0.25, 30
STATISTICS = (
    "log_bytes",
    "upper_share",
    "symbol_share",
    "digit_share",
    "space_share",
    "log_word_length",
    "distinct_share",
    "repeat_share",
    "bare_word_share",
    "line_share",
    "sentence_share",
    "top_word_share",
)
_UPPER, _DIGIT, _SYMBOL = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = _DIGIT[48:58] = True
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()?-"]] = True


def statistics(text: str) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``."""
    raw = np.frombuffer(text.encode(), np.uint8)
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    seen = np.bincount(raw, minlength=256)
    size, n = len(raw), len(words)
    distinct = Counter(words)
    repeats = sum(map(eq, words, words[1:]))
    bare = sum(1 for w in distinct if w.isalpha()) / len(distinct)
    letters = size - seen[32] - seen[10]
    root = np.sqrt
    return [
        float(v)
        for v in (
            np.log1p(size),
            root(seen[_UPPER].sum() / size),
            root(seen[_SYMBOL].sum() / size),
            root(seen[_DIGIT].sum() / size),
            seen[32] / size,
            np.log(letters / n),
            len(distinct) / n * np.log1p(n) / 4,
            root(repeats / n),
            bare,
            root(seen[10] / n),
            root((seen[46] + seen[63]) / n),
            root(max(distinct.values()) / n),
        )
    ]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = [statistics(text.as_py() or "") for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(x, pa.list_(pa.float64()))], names=["id", "x"]
        )


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the statistics ``x`` of every row; NULL texts count as empty."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _measure, "id long, x array<double>"
    )


class Discriminant:
    """Two normal densities with shrunk covariances and their Cholesky factors."""

    def __init__(self, counts, means, covariances, shrinkage: float = SHRINKAGE):
        self.level = 0.0
        total = sum(counts)
        pooled = sum(n * np.diag(c) for n, c in zip(counts, covariances, strict=True)) / total
        pooled = np.diag(pooled + 1e-6)
        self.classes = []
        for n, mean, covariance in zip(counts, means, covariances, strict=True):
            factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * pooled)
            constant = np.log(n / total) - np.log(np.diag(factor)).sum()
            self.classes.append((mean, np.linalg.inv(factor), constant))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1: over a half where the second class is likelier.

        ``level`` is the log-odds at which neither is.
        """
        bad, good = (
            constant - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1)
            for mean, inverse, constant in self.classes
        )
        # The mean over the statistics, which keeps far documents apart in a double.
        return 1 / (1 + np.exp(np.clip((bad - good) / x.shape[1] + self.level, -700, 700)))


def fit(measured: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit on all labelled rows; ``labels`` has ``id`` and ``label`` (0 or 1).

    Class sizes, sums and products are summed by Spark, and so are the scores
    that settle the level between the classes.  Without at least two rows of
    either class there is no model.
    """
    known = materialize(
        measured.join(labels.where("label in (0, 1)"), "id").select("label", "x"), "quality-labelled"
    )
    d = len(STATISTICS)
    x = [F.col("x")[i] for i in range(d)]
    sums = [F.sum(x[i]) for i in range(d)] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    rows = (
        known.groupBy("label")
        .agg(F.count("*").alias("n"), F.array(*sums).alias("sums"))
        .orderBy("label")
        .collect()
    )
    if len(rows) < 2 or min(r.n for r in rows) < 2:
        return None
    means, covariances = [], []
    for r in rows:
        values = np.array(r.sums) / r.n
        square = np.zeros((d, d))
        square[np.triu_indices(d)] = values[d:]
        square += np.triu(square, 1).T
        means.append(values[:d])
        covariances.append(square - np.outer(values[:d], values[:d]))
    model = Discriminant([r.n for r in rows], means, covariances)
    # Here a row goes by its label, not by its id.
    scored = with_scores(known.select(F.col("label").cast("long").alias("id"), "x"), model)
    odds = F.coalesce(F.try_divide("score", 1 - F.col("score")), F.lit(float("inf")))
    step = F.least(F.greatest(F.log(F.greatest(odds, F.lit(1e-300))), F.lit(-LEVEL_REACH)), F.lit(LEVEL_REACH))
    steps = scored.groupBy(F.floor(step / LEVEL_STEP).alias("step")).agg(
        F.count_if(F.col("id") == 0).alias("bad"), F.count_if(F.col("id") == 1).alias("good")
    )
    model.level = LEVEL_STEP * best_step({r.step: (r.bad, r.good) for r in steps.collect()})
    return model


def best_step(counts: dict[int, tuple[int, int]]) -> float:
    """The step that parts bad from good rows with the fewest errors, or the middle of several.

    ``counts`` has the numbers of bad and good rows by step; those at a step and
    above it count as good.
    """
    steps = np.arange(min(counts), max(counts) + 2)
    bad, good = np.array([counts.get(int(s), (0, 0)) for s in steps]).T
    errors = np.cumsum(good) - good + bad[::-1].cumsum()[::-1]
    best = steps[errors == errors.min()]
    return float(best[0] + best[-1]) / 2


def with_scores(measured: DataFrame, model: Discriminant | None) -> DataFrame:
    """``id`` and ``score`` of measured rows; without a model every score is a half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            score = model.score(x) if model and len(batch) else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score)], names=["id", "score"])

    return measured.mapInArrow(run, "id long, score double")


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); labels of held-out
    documents, NULL labels and labels of NULL ids are not learned from.
    Empty and NULL texts are scored like any other.  If a class has no labels,
    every score is a half and every document is predicted good.
    """
    measured = materialize(document_statistics(docs), "quality-statistics")
    known = labels.where(~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("id"), F.col("quality").alias("label")
    )
    return with_scores(measured, fit(measured, known)).select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def score_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the quality labels."""
    return score_quality(read_source(spark, folder, "documents"), read_source(spark, folder, "labels"))
