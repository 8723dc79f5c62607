"""Clusters of vectors around centroids, with zone maps along a Hilbert curve.

Vectors are sorted along a Hilbert curve through all dimensions and cut into
blocks, each with the smallest and largest value per dimension.  For any point
in that box, the distances to two centroids differ by at least a bound that
the corners of the box give.  A centroid that is farther than another one in
the whole box is no candidate, and the block's vectors are only compared with
the candidates.  Vectors are whole numbers, so all results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dimensional import bounded_broadcast
from strata.sources.storage import materialize, read_source

# Vectors in a block, and bits for the place along each dimension on the curve.
BLOCK = 128
CURVE_BITS = 2
# Larger components could lead to distances that no 64-bit number holds.
LARGEST = 1 << 26


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Where cells of a grid with ``2 ** bits`` steps per dimension lie on the Hilbert curve.

    The keys sort like the places.  Each step from one place to the next
    changes one coordinate by one.
    """
    x = cells.T.astype(np.uint8).copy()
    for shift in range(bits - 1, 0, -1):
        low = np.uint8((1 << shift) - 1)
        for row in x:
            turned = (row >> shift & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ row) & low).astype(np.uint8)
            x[0] ^= np.where(turned, low, swapped)
            row ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint8)
    for shift in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> shift & 1, (1 << shift) - 1, 0).astype(np.uint8)
    x ^= flips
    planes = np.concatenate([x >> shift & 1 for shift in range(bits - 1, -1, -1)])
    return [key.tobytes() for key in np.packbits(planes, axis=0).T]


def _whole_vectors(dimensions: int, scale: float):
    """Batches of ``id`` and ``vector`` with vectors as whole numbers; others are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(lists), dimensions))
            parts = batch["vector"].flatten().cast(pa.float64())
            values = np.floor(scale * parts.to_numpy(zero_copy_only=False).reshape(-1, dimensions))
            # A NULL component has become a NaN, which fails the comparison.
            good = (np.abs(values) < LARGEST).all(axis=1)
            points = values[good].astype("<i4")
            columns = [batch["id"].filter(pa.array(good)), pa.array([p.tobytes() for p in points], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "point"])

    return run


def _points(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dimensions)


def _spread(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, squares = 0, np.zeros(dimensions), np.zeros(dimensions)
        for batch in batches:
            x = _points(batch["point"], dimensions).astype(float)
            count, total, squares = count + len(x), total + x.sum(axis=0), squares + (x * x).sum(axis=0)
        columns = {"k": np.arange(dimensions), "n": [count] * dimensions, "total": total, "squares": squares}
        yield pa.RecordBatch.from_pydict(columns)

    return run


def _curve(middle: np.ndarray, width: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _points(batch["point"], len(middle))
            # The middle 3 deviations are divided evenly; the outer cells reach to the ends.
            cells = np.floor(((x - middle) / width / 3 + 0.5) * (1 << CURVE_BITS))
            keys = hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=[*batch.schema.names, "key"])

    return run


def _blocks(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.slice(k, BLOCK)
                x = _points(part["point"], dimensions)
                block = {
                    "ids": pa.array([part["id"].to_pylist()], pa.list_(pa.int64())),
                    "points": [x.tobytes()],
                    "low": [x.min(axis=0).tobytes()],
                    "high": [x.max(axis=0).tobytes()],
                }
                yield pa.RecordBatch.from_pydict(block)

    return run


def block_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of neighbours on the Hilbert curve, from rows of ``id`` and ``point``.

    Each has ``ids``, ``points`` and the corners ``low`` and ``high`` of its box.
    """
    parts = vectors.select("point").mapInArrow(_spread(dimensions), "k long, n long, total double, squares double")
    sums = parts.groupBy("k").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    # One row for each dimension.
    n, total, squares = np.array([r[1:] for r in sorted(sums.collect())], float).reshape(-1, 3).T
    middle = total / np.maximum(n, 1)
    width = np.sqrt(np.maximum(squares / np.maximum(n, 1) - middle**2, 1e-9))
    # A row number spreads equal vectors over several partitions.
    keyed = vectors.mapInArrow(_curve(middle, width), "id long, point binary, key binary")
    keyed = materialize(keyed.withColumn("row", F.monotonically_increasing_id()), "vector-keys")
    ordered = keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    blocks = ordered.select("id", "point").mapInArrow(
        _blocks(dimensions), "ids array<long>, points binary, low binary, high binary"
    )
    return materialize(blocks, "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers of the centroids that may be nearest to some point of a box."""
    middle = (low + high) / 2
    best = ((centroids - middle) ** 2).sum(axis=1).argmin()
    # Twice the way from a centroid to the best one: times a point, it tells how the distances differ.
    way = 2 * (centroids[best] - centroids)
    differ = np.where(way > 0, way * low, way * high).sum(axis=1)
    differ += (centroids**2).sum(axis=1) - (centroids[best] ** 2).sum()
    return np.flatnonzero(differ <= 0)


def nearest(x: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid to each row of ``x`` and its squared distance; the first of equally near ones.

    All numbers are whole, of type float if they and the distances are below
    ``2 ** 53``, where floats are exact.
    """
    open_ = candidates(low, high, centroids)
    some = centroids[open_]
    apart = (x * x).sum(axis=1)[:, None] - 2 * (x @ some.T) + (some * some).sum(axis=1)
    best = apart.argmin(axis=1)
    return open_[best], apart[np.arange(len(x)), best].astype(np.int64)


def _exact(centroids: np.ndarray, *corners: np.ndarray) -> type:
    reach = max(int(np.abs(c).max()) for c in (centroids, *corners))
    return np.float64 if centroids.shape[1] * (2 * reach) ** 2 < 1 << 52 else np.int64


def _compared(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Each block of ``batches`` with its points, their nearest centroids and distances."""
    for batch in batches:
        for k in range(len(batch)):
            points, low, high = (
                np.frombuffer(batch[name][k].as_buffer(), "<i4") for name in ("points", "low", "high")
            )
            kind = _exact(centroids, low, high)
            x = points.reshape(-1, centroids.shape[1]).astype(kind)
            yield batch, k, x, *nearest(x, low.astype(kind), high.astype(kind), centroids.astype(kind))


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; those without any stay."""
    count, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, dimensions + 1), np.int64)
        for _, _, x, cluster, _ in _compared(batches, centroids):
            own = np.arange(count)[:, None] == cluster
            total[:, :-1] += (own.astype(x.dtype) @ x).astype(np.int64)
            total[:, -1] += own.sum(axis=1)
        places = np.arange(total.size)
        yield pa.RecordBatch.from_pydict({"place": places, "total": total.ravel()})

    # One row for each component of each centroid.
    columns = blocks.select("points", "low", "high")
    sums = columns.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(count * (dimensions + 1), np.int64)
    for place, value in sums:
        total[place] = value
    total = total.reshape(count, -1)
    size = total[:, -1:]
    return np.where(size > 0, total[:, :-1] // np.maximum(size, 1), centroids)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: float = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors, and return a row per vector (``id, cluster, distance``) and the centroids.

    A vector counts if it has ``dimensions`` components and none is NULL, not
    finite or, after scaling, of ``LARGEST`` or more; other rows are left out.
    Components become ``floor(scale * x)``.  The first centroids are those
    ``clusters`` vectors whose SHA-256 of ``<seed>:<id>`` is smallest, or all if
    there are fewer.  Each round assigns every vector to the nearest centroid
    by squared distance, the first of equally near ones, and moves each
    centroid to the mean of its vectors, rounded down.  Then vectors are
    assigned once more.  Repeated rows count each time, rows without an id are
    the last to become centroids, and an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    whole = materialize(rows.mapInArrow(_whole_vectors(dimensions, scale), "id long, point binary"), "vectors")
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(code.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = np.frombuffer(b"".join(r.point for r in first), "<i4").reshape(-1, dimensions).astype(np.int64)
    found = "id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], found), centroids
    blocks = block_vectors(whole, dimensions)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, k, _, cluster, distance in _compared(batches, centroids):
            columns = [batch["ids"][k].values, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    return blocks.mapInArrow(run, found), centroids


def cluster_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with how tight its cluster and all clusters are."""
    found, centroids = cluster_vectors(read_source(spark, folder, "embeddings"), seed=2)
    found = materialize(found, "vector-clusters")
    listed = [(k, ",".join(map(str, c))) for k, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(listed, "cluster int, components string")
    # One row for each cluster.
    tight = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.broadcast(found.agg(F.sum("distance").alias("inertia")))
    return (
        found.join(bounded_broadcast(tight), "cluster")
        .join(F.broadcast(names), "cluster")
        .crossJoin(total)
        .select(
            F.col("id").alias("vec_id"),
            "cluster",
            "distance",
            "cluster_inertia",
            "inertia",
            F.sha2("components", 256).alias("centroid_sha256"),
        )
    )
