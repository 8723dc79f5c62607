"""Chat formatting with minimum-cost repair of the order of roles.

A legal conversation may open with the system and then alternates between user
and assistant, the user first.  Turns that break this are repaired: a turn is
merged into the one before it, gets another role, or an empty turn is inserted
before it.  Each repair has a cost, and dynamic programming over the roles
finds the cheapest repair of the whole conversation.

The cost of getting from one role to another over a stretch of turns is a
small matrix, and stretches are joined by a (min, +) product.  So a
conversation of any length is dealt to many tasks: the matrices of its
stretches settle which role each starts and ends with, and then the stretches
are repaired on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import materialize, read_source

ROLES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
MERGE, RELABEL, INSERT, NAME = 1.0, 1.5, 2.0, 0.25
# What may follow a role, at what cost; an inserted turn is named.
STEPS: dict[tuple[int, int], tuple[float, int | None]] = {
    (START, SYSTEM): (0, None),
    (START, USER): (0, None),
    (START, ASSISTANT): (INSERT, USER),
    (SYSTEM, SYSTEM): (MERGE, None),
    (SYSTEM, USER): (0, None),
    (SYSTEM, ASSISTANT): (INSERT, USER),
    (USER, USER): (MERGE, None),
    (USER, ASSISTANT): (0, None),
    (ASSISTANT, USER): (0, None),
    (ASSISTANT, ASSISTANT): (MERGE, None),
}
_STEP = np.full((4, 4), np.inf)
for _pair, (_cost, _) in STEPS.items():
    _STEP[_pair] = _cost


def _turn_costs(role: str | None) -> np.ndarray:
    """The cost of each role for a turn; one without a known role must get a name."""
    known = ROLES.index(role) if role in ROLES[1:] else None
    return np.array([np.inf] + [NAME if known is None else RELABEL * (r != known) for r in range(1, 4)])


_COSTS = {role: _STEP + _turn_costs(role) for role in (*ROLES[1:], None)}


def _matrix(role: str | None) -> np.ndarray:
    return _COSTS.get(role, _COSTS[None])


def stretch_costs(roles: list[str | None]) -> np.ndarray:
    """The least cost from each role before a stretch of turns to each role at its end."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _matrix(role)[None]).min(axis=1)
    return total


def cheapest_roles(matrices: list[np.ndarray], first: int = START, last: int | None = None) -> list[int]:
    """The role after each step on the cheapest way from ``first``, to ``last`` if given."""
    cost = np.full(4, np.inf)
    cost[first] = 0
    back = []
    for matrix in matrices:
        ways = cost[:, None] + matrix
        back.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    state = int(cost.argmin()) if last is None else last
    out = []
    for choice in reversed(back):
        out.append(state)
        state = int(choice[state])
    return out[::-1]


def repair(roles: list[str | None], first: int = START, last: int | None = None) -> Iterator[tuple[int | None, str, str]]:
    """The repaired stretch: place of the turn (None: inserted), role and action."""
    before = first
    for place, role in enumerate(cheapest_roles([_matrix(r) for r in roles], first, last)):
        cost, inserted = STEPS[before, role]
        if inserted is not None:
            yield None, ROLES[inserted], "insert"
        action = "keep" if ROLES[role] == roles[place] else "relabel"
        yield place, ROLES[role], "merge" if before == role else action
        before = role


def render(role: str, text: str, action: str) -> str:
    """A turn as training text.  A merged turn goes on under the heading of the one before."""
    heading = "" if action == "merge" else f"<|{role}|>\n"
    return f"{heading}{text.replace('<|', '< |')}\n"


def _stretches(batches: Iterator[pa.RecordBatch], key: tuple[str, ...]) -> Iterator[list[dict]]:
    """Neighbouring rows with the same key."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda r: tuple(r[k] for k in key)):
        yield list(group)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    for rows in _stretches(batches, ("conv",)):
        for place, row in enumerate(rows):
            row |= {"place": place, "costs": None}
        rows[0]["costs"] = stretch_costs([r["role"] for r in rows]).ravel().tolist()
        out += rows
        if len(out) >= 5000:
            yield pa.RecordBatch.from_pylist(out, _SUMMED)
            out = []
    yield pa.RecordBatch.from_pylist(out, _SUMMED)


_TURN = [("conv", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("stretch", pa.int32())]
_SUMMED = pa.schema([*_TURN, ("place", pa.int64()), ("costs", pa.list_(pa.float64()))])
_REPAIRED = pa.schema(
    [("conv", pa.int64()), ("position", pa.int64()), ("turn", pa.int64())]
    + [(name, pa.string()) for name in ("role", "action", "text", "rendered")]
)


def _joined(rows: pd.DataFrame) -> pd.DataFrame:
    """The roles before and after each stretch of a conversation."""
    rows = rows.sort_values("stretch")
    ends = cheapest_roles([np.array(c).reshape(4, 4) for c in rows["costs"]])
    return pd.DataFrame(
        {"conv": rows["conv"], "stretch": rows["stretch"], "first": [START, *ends[:-1]], "last": ends}
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = []
    for rows in _stretches(batches, ("conv", "stretch")):
        first, last = rows[0]["first"], rows[0]["last"]
        ways = repair([r["role"] for r in rows], START if first is None else first, last)
        for position, (place, role, action) in enumerate(ways):
            text = "" if place is None else rows[place]["text"] or ""
            out.append(
                {
                    "conv": rows[0]["conv"],
                    "position": (rows[0]["stretch"] << 32) + position,
                    "turn": None if place is None else rows[place]["turn"],
                    "role": role,
                    "action": action,
                    "text": text,
                    "rendered": render(role, text, action),
                }
            )
        if len(out) >= 5000:
            yield pa.RecordBatch.from_pylist(out, _REPAIRED)
            out = []
    yield pa.RecordBatch.from_pylist(out, _REPAIRED)


def format_conversations(turns: DataFrame, stretches: int | None = None) -> DataFrame:
    """Repair and render conversations; ``turns`` has ``conv_id, turn, role, text``.

    Returns a row per turn, repaired or inserted: ``conv_id``, ``position``
    (grows along the conversation), ``turn`` (NULL if inserted), ``role``,
    ``action`` (``keep``, ``merge``, ``relabel`` or ``insert``), ``text`` and
    ``rendered``; the latter, joined by position, is the whole conversation.
    Turns without a number come last, and equal numbers go by role and text.
    Unknown and NULL roles get the cheapest role, NULL texts are empty, and
    repeated rows are turns like any other.  Turns with a NULL ``conv_id`` form
    one conversation.  ``stretches`` is the number of parts that the rows are
    dealt to, by default the session's number of shuffle partitions.
    """
    session = turns.sparkSession
    parts = stretches or int(session.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("conv").asc_nulls_first(), F.col("turn").asc_nulls_last(), "role", F.xxhash64("text")]
    dealt = (
        turns.select(F.col("conv_id").alias("conv"), "turn", "role", "text")
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("stretch", F.spark_partition_id())
    )
    kept = "conv long, turn long, role string, text string, stretch int"
    summed = materialize(
        dealt.select(
            "conv", F.col("turn").cast("long").alias("turn"), "role", "text", "stretch"
        ).mapInArrow(_summed, f"{kept}, place long, costs array<double>"),
        "chat-stretches",
    )
    heads = summed.where("costs is not null").select("conv", "stretch", "costs")
    # A boundary between stretches cuts one conversation at most, so these are
    # at most twice as many rows as there are stretches.
    several = heads.groupBy("conv").agg(F.count("*").alias("n")).where("n > 1")
    cut = heads.join(F.broadcast(several), heads["conv"].eqNullSafe(several["conv"]), "left_semi")
    ends = cut.groupBy("conv").applyInPandas(_joined, "conv long, stretch int, first int, last int")
    ends = materialize(ends, "chat-ends").withColumnsRenamed({"conv": "c", "stretch": "s"})
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s"))
    return (
        summed.join(F.broadcast(ends), same, "left")
        .select("conv", "stretch", "place", "turn", "role", "text", "first", "last")
        .repartition("conv", "stretch")
        .sortWithinPartitions("conv", "stretch", "place")
        .mapInArrow(
            _repaired,
            "conv long, position long, turn long, role string, action string, text string, rendered string",
        )
        .withColumnRenamed("conv", "conv_id")
    )


def format_conversations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation, with legal roles and as training text."""
    return format_conversations(read_source(spark, folder, "conversations"))
