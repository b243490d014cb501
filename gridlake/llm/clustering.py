"""Group vectors around centroids, with distances gathered from tables of squared differences.

Vectors are scaled to whole numbers, so few values occur in each dimension. In
every round a table holds the squared difference of each such value from each
centroid; a distance is then a sum of table entries and no vector is ever
subtracted from a centroid. All sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.shared import stored
from gridlake.llm.vectors import finite, matrix

#: Vectors that are coded, and looked up, at a time.
BLOCK = 4096
_LOW = (1 << 32) - 1


class Coded(NamedTuple):
    """A block of vectors by dimension: the values that occur there, and each vector's place among them."""

    values: list[np.ndarray]
    places: np.ndarray


def whole(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Components as whole numbers, held where a squared distance still fits into 63 bits."""
    most = 1 << (61 - vectors.shape[1].bit_length()) // 2
    return np.floor(np.clip(vectors * scale, -most, most)).astype(np.int64)


def coded(vectors: np.ndarray) -> Coded:
    found = [np.unique(column, return_inverse=True) for column in vectors.T]
    return Coded([values for values, _ in found], np.array([places for _, places in found], np.uint16))


def nearest(block: Coded, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and squared distance; ties go to the smaller number."""
    total = np.zeros((block.places.shape[1], len(centroids)), np.int64)
    for values, places, centres in zip(block.values, block.places, centroids.T, strict=True):
        table = (values[:, None] - centres) ** 2
        total += table[places]
    near = total.argmin(1)
    return near, total[np.arange(len(near)), near]


def _code(size: int, scale: float):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                block = coded(whole(matrix(batch.column(0).slice(low, BLOCK), size), scale))
                values = np.concatenate(block.values).astype(np.int32).tobytes()
                arrays = [pa.array([[len(v) for v in block.values]], pa.list_(pa.int32())), pa.array([values], pa.binary()), pa.array([block.places.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["counts", "vals", "places"])

    return code


def _sums(centroids: np.ndarray):
    """Totals by cluster: of each component, the vectors, and the upper and lower half of distances."""
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 3, k), np.int64)
        for batch in batches:
            for counts, values, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                split = np.split(np.frombuffer(values, np.int32).astype(np.int64), np.cumsum(counts)[:-1])
                block = Coded(split, np.frombuffer(places, np.uint16).reshape(size, -1))
                near, distance = nearest(block, centroids)
                parts = [v[p] for v, p in zip(block.values, block.places, strict=True)]
                for row, part in enumerate([*parts, np.ones(len(near)), distance >> 32, distance & _LOW]):
                    # A block's sums stay below 2**53, where floating point is exact.
                    total[row] += np.bincount(near, part, k).astype(np.int64)
        part, cluster = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(total[part, cluster])], names=["cluster", "part", "total"])

    return add


def _totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The same for all vectors, as whole numbers of any size: one short row a cluster reaches the driver."""
    out = np.zeros((centroids.shape[1] + 3, len(centroids)), object)
    summed = blocks.mapInArrow(_sums(centroids), "cluster int, part int, total long").groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    for cluster, part, total in summed.collect():
        out[part, cluster] = int(total)
    return out


def _assigner(centroids, scale: float):
    @F.arrow_udf("cluster int, distance long")
    def assign(vectors: pa.Array) -> pa.Array:
        centres = centroids.value
        near, distance = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64)
        for low in range(0, len(vectors), BLOCK):
            block = coded(whole(matrix(vectors.slice(low, BLOCK), centres.shape[1]), scale))
            near[low : low + BLOCK], distance[low : low + BLOCK] = nearest(block, centres)
        return pa.StructArray.from_arrays([pa.array(near), pa.array(distance)], ["cluster", "distance"])

    return assign


def clusters(
    vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: float = 1024, seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of k-means over floor(scale * x).

    The first centroids are the vectors with the least SHA-256 of
    ``seed:vec_id``. A round moves each centroid to the floor of its vectors'
    mean; one without vectors stays.

    Returns each input row as struct ``row``, with ``cluster``, squared
    ``distance``, ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid``. Vectors that are null, of another
    length than ``size`` or have null or non-finite components are left out. With
    fewer vectors than ``k`` each starts a cluster. Repeated rows each count;
    rows without an id start no cluster unless too few others are there.
    Components beyond about 2**27 and sums beyond a long are held there.
    """
    spark = vectors.sparkSession
    usable = vectors.where(finite(vector) & (F.size(vector) == size))
    blocks = stored(usable.select(F.col(vector).cast("array<double>")).mapInArrow(_code(size, scale), "counts array<int>, vals binary, places binary"), "coded-vectors")
    first = usable.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")), 256).alias("hash"), F.col(vector).cast("array<double>").alias("v"))
    chosen = first.orderBy(F.asc_nulls_last("hash"), "v").limit(k).collect()
    centroids = whole(np.array([row["v"] for row in chosen], float).reshape(-1, size), scale)
    for _ in range(rounds if chosen else 0):
        totals = _totals(blocks, centroids)
        for cluster in np.flatnonzero(totals[size] > 0):
            centroids[cluster] = totals[:size, cluster] // totals[size, cluster]

    totals = _totals(blocks, centroids)
    inertia = [int(high << 32) + int(low) for high, low in zip(totals[size + 1], totals[size + 2], strict=True)]
    most = (1 << 63) - 1
    rows = [(i, min(own, most), min(sum(inertia), most), centroids[i].tolist()) for i, own in enumerate(inertia)]
    groups = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    assign = _assigner(spark.sparkContext.broadcast(centroids), scale)
    found = usable.select(F.struct("*").alias("row"), assign(F.col(vector).cast("array<double>")).alias("found")).select("row", "found.*")
    return found.join(F.broadcast(groups), "cluster").select("row", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
