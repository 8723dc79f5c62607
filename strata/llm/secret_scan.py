"""Secrets in texts: named patterns, and random strings found by Markov models.

Passwords in assignments, access keys and long hex strings have patterns of
their own.  Other secrets are just random characters.  Two Markov models, one
of random strings and one of ordinary identifiers, give each long token the
log-likelihood ratio of its character pairs; tokens that the first model
explains better are reported too.  Both learn from fixed samples, not from the
texts that are searched.

Everything is made of Spark SQL functions.  Positions count code points: what
``split`` leaves between the matches gives their distances.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.identifiers import ordinary_identifiers, random_keys
from strata.sources.storage import materialize, read_source

_VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?" + f"({_VALUE}+)"
)
ASSIGN_VALUE_LENGTH = 8
# The patterns of each kind, in the order of kinds at the same start.  Runs
# of one class are taken whole, so a least length finds the same as a filter.
KINDS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
# Tokens that the models judge, unless they are plain numbers.
TOKEN = "[A-Za-z0-9+/_-]{16,}"
NUMBER = "^[0-9+/_-]*$"
RANDOM = "random"
_SPAN = "array<struct<start: long, end: long, text: string>>"


def spans(text: Column, pattern: str) -> Column:
    """Start, end and text of the leftmost matches of a pattern that never matches empty."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    walk = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("text")),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("out")),
        lambda state, pair: F.struct(
            (
                state["at"] + F.length(pair["gap"]) + F.coalesce(F.length(pair["text"]), F.lit(0))
            ).alias("at"),
            F.when(
                pair["text"].isNotNull(),
                F.concat(
                    state["out"],
                    F.array(
                        F.struct(
                            (state["at"] + F.length(pair["gap"])).alias("start"),
                            (state["at"] + F.length(pair["gap"]) + F.length(pair["text"])).alias("end"),
                            pair["text"].alias("text"),
                        )
                    ),
                ),
            )
            .otherwise(state["out"])
            .alias("out"),
        ),
        lambda state: state["out"],
    )
    return F.when(text.rlike(pattern), walk).otherwise(F.array().cast(_SPAN))


def transitions(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of ASCII characters, random over ordinary.

    ``samples`` has ``text`` and ``random`` (true or false).  Pairs are counted
    by Spark; at most 2 * 128 * 128 counts are collected.  Every pair counts
    once more than it occurs.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("text") - 1))
    pair = [F.ascii(F.substr("text", F.col("i") + k, F.lit(1))) for k in (0, 1)]
    counts = (
        samples.where("length(text) > 1")
        .select("random", "text", at.alias("i"))
        .groupBy("random", (pair[0] * 128 + pair[1]).alias("pair"))
        .agg(F.count("*").alias("n"))
        .collect()
    )
    table = {True: [1.0] * 16384, False: [1.0] * 16384}
    for r in counts:
        table[r.random][r.pair] += r.n
    after = {k: [sum(v[a : a + 128]) for a in range(0, 16384, 128)] for k, v in table.items()}
    return [
        math.log(table[True][p] / after[True][p // 128])
        - math.log(table[False][p] / after[False][p // 128])
        for p in range(16384)
    ]


def randomness(token: Column, table: list[float]) -> Column:
    """The mean log-likelihood ratio over the character pairs of an ASCII token."""
    # Text that is split and cast is folded into one constant.
    ratio = F.split(F.lit(",".join(f"{x:.5g}" for x in table)), ",").cast("array<double>")
    code = F.transform(
        F.sequence(F.lit(1), F.length(token)), lambda i: F.ascii(F.substr(token, i, F.lit(1)))
    )
    pairs = F.zip_with(
        F.slice(code, F.lit(1), F.length(token) - 1),
        F.slice(code, F.lit(2), F.length(token) - 1),
        lambda a, b: F.get(ratio, a * 128 + b),
    )
    total = F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x)
    return total / (F.length(token) - 1)


def _named(found: Column, kind: str) -> Column:
    """Spans with their kind, and its place in the order of kinds."""
    rank = [*KINDS, RANDOM].index(kind)
    return F.transform(
        found,
        lambda s: F.struct(
            s["start"], F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"], s["text"]
        ),
    )


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """``id`` and ``secrets`` for every row: an array of ``start, kind, end, text``.

    Secrets are sorted by start and then by kind in the order of ``KINDS``;
    ``end`` is exclusive.  Tokens of 16 or more characters with a mean
    log-likelihood ratio over ``threshold`` are of kind ``random``, unless they
    overlap another secret or are plain numbers.  NULL and empty texts hold
    nothing; repeated rows and NULL ids are judged like others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = {kind: spans(text, pattern) for kind, pattern in KINDS.items()}
    found["assign"] = F.filter(
        found["assign"],
        lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= ASSIGN_VALUE_LENGTH,
    )
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.concat(*[_named(found[kind], kind) for kind in KINDS]).alias("named"),
            spans(text, TOKEN).alias("tokens"),
        ),
        "secret-spans",
    )
    samples = [(key, True) for key in random_keys()] + [(name, False) for name in ordinary_identifiers()]
    table = transitions(docs.sparkSession.createDataFrame(samples, "text string, random boolean"))
    extra = F.filter(
        "tokens",
        lambda t: ~F.exists("named", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
        & ~t["text"].rlike(NUMBER)
        & (randomness(t["text"], table) > threshold),
    )
    every = F.concat("named", _named(extra, RANDOM))
    return rows.select(
        "id",
        F.transform(
            F.array_sort(every), lambda s: F.struct(s["start"], s["kind"], s["end"], s["text"])
        ).alias("secrets"),
    )


def _listed(secrets: Column) -> Column:
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _count(secrets: Column, kind: str) -> Column:
    return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where they lie."""
    secrets = F.col("secrets")
    return find_secrets(read_source(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        *[_count(secrets, kind) for kind in KINDS],
        F.sha2(_listed(F.filter(secrets, lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        _listed(secrets).alias("spans"),
        _count(secrets, RANDOM),
    )
