"""Approximate nearest neighbours in a hierarchical k-means tree, searched best bin first.

A tree fitted to a sample splits all vectors into leaves. Each query walks the tree
with a priority queue and visits the most promising leaves; how many it takes is
measured on sample queries with known neighbours. Leaves lie together in tiles
of limited size, and a tile meets only the queries that visit it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.shared import stored
from gridlake.llm.vectors import finite, matrix

#: Branches of a node, and sampled vectors that a leaf holds at most.
BRANCHES, LEAF = 16, 128
#: Vectors of a tile, leaves that share one, and queries that meet it in one task.
TILE, SHARING, ASKED = 1 << 15, 63, 1 << 18
#: A leaf's best vectors score about so many standard deviations above its centroid.
REACH = 3


class Tree(NamedTuple):
    """Nodes by number: centroid, standard deviation of its sample around it, children, and number as a leaf (-1 for others)."""

    centroid: np.ndarray
    spread: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to: the nearest child at every node on the way."""
        node = np.zeros(len(vectors), np.int64)
        open_ = [0] if self.children[0] else []
        while open_:
            at = open_.pop()
            rows = np.flatnonzero(node == at)
            if len(rows):
                node[rows] = np.array(self.children[at])[_closest(vectors[rows], self.centroid[self.children[at]])]
                open_ += [child for child in self.children[at] if self.children[child]]
        return self.leaf[node]

    def visits(self, queries: np.ndarray, most: int) -> np.ndarray:
        """Each query's leaves, most promising first, ``most`` of them; -1 after the last."""
        promise = queries @ self.centroid.T + REACH * np.linalg.norm(queries, axis=1)[:, None] * self.spread
        found = np.full((len(queries), most), -1)
        leaf = self.leaf.tolist()
        for row, worth in enumerate((-promise).tolist()):
            queue, n = [(worth[0], 0)], 0
            while queue and n < most:
                _, node = heapq.heappop(queue)
                if leaf[node] >= 0:
                    found[row, n] = leaf[node]
                    n += 1
                for child in self.children[node]:
                    heapq.heappush(queue, (worth[child], child))
        return found


def _closest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)


def grow(sample: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF, rounds: int = 8, seed: int = 1) -> Tree:
    """Split a sample by k-means, and every part again, until a part has at most ``leaf`` vectors."""
    rng = np.random.default_rng(seed)
    centroid, spread, children, number = [], [], [], []

    def add(rows: np.ndarray) -> int:
        node, part = len(centroid), sample[rows]
        centre = part.mean(0) if len(part) else np.zeros(sample.shape[1])
        centroid.append(centre)
        spread.append(np.sqrt(((part - centre) ** 2).sum(1).mean() / sample.shape[1]) if len(part) else 0.0)
        children.append([])
        number.append(-1)
        if len(rows) > leaf:
            centres = part[rng.choice(len(part), min(branches, 1 + len(part) // leaf), replace=False)]
            for _ in range(rounds):
                near = _closest(part, centres)
                size = np.bincount(near, minlength=len(centres))
                total = np.stack([np.bincount(near, column, len(centres)) for column in part.T], 1)
                centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
            near = _closest(part, centres)
            groups = [rows[near == i] for i in np.unique(near)]
            # Copies of one vector can't be split.
            if len(groups) > 1:
                children[node] = [add(group) for group in groups]
        if not children[node]:
            number[node] = sum(n >= 0 for n in number)
        return node

    add(np.arange(len(sample)))
    return Tree(np.array(centroid), np.array(spread), children, np.array(number))


def _placer(tree, width: int):
    """Leaf of each vector; those of another length than the tree's share the leaf ``-length``."""

    @F.arrow_udf("long")
    def place(vectors: pa.Array) -> pa.Array:
        length = vectors.value_lengths().to_numpy(zero_copy_only=False)
        leaf = -length.astype(np.int64)
        own = np.flatnonzero(length == width)
        if len(own):
            leaf[own] = tree.value.place(matrix(vectors.take(pa.array(own)), width))
        return pa.array(leaf)

    return place


class Spot(NamedTuple):
    """Where a leaf's vectors lie: its first tile, the number of tiles it is dealt over, its number within the tile."""

    tile: int
    parts: int
    number: int


def tiles(counts: dict[int, int], size: int = TILE) -> dict[int, Spot]:
    """Put neighbouring leaves together into tiles; a leaf above the size gets several for itself, one of other lengths its own."""
    spots, tile, held, number = {}, 0, 0, 0
    for leaf, count in sorted(counts.items()):
        parts = -(-count // size)
        alone = parts > 1 or leaf < 0
        if number and (alone or held + count > size or number == SHARING):
            tile, held, number = tile + 1, 0, 0
        spots[leaf] = Spot(tile, parts, number)
        tile, held, number = (tile + parts, 0, 0) if alone else (tile, held + count, number + 1)
    return spots


def best(scores: np.ndarray, exact, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and scores of each row's ``k`` highest, ties to the smaller id; -inf never counts.

    A matrix product may differ in its last digits between equal vectors, so what
    lies close to the cut is compared by ``exact``.
    """
    last = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    rows, columns = np.nonzero((scores >= (last - np.abs(last) * 1e-9)[:, None]) & (scores > -np.inf))
    found = exact(rows, columns)
    order = np.lexsort((ids[columns], -found, rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[order], columns[order], found[order]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products row by row, added up in order, so that equal rows give equal sums."""
    total = np.zeros(len(left))
    for a, b in zip(left.T, right.T, strict=True):
        total += a * b
    return total


def _brute(queries: tuple[np.ndarray, np.ndarray], width: int, k: int):
    """Exact search for few queries: each task passes on its best ``k`` a batch."""
    names, wanted = queries

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaf, vectors = batch["id"].to_numpy(zero_copy_only=False), batch["leaf"].to_numpy(zero_copy_only=False), batch["v"]
            own = np.flatnonzero(leaf >= 0)
            if len(own):
                ids, leaf, v = ids[own], leaf[own], matrix(vectors.take(pa.array(own)), width)
                scores = np.where(names[:, None] == ids, -np.inf, wanted @ v.T)
                rows, columns, found = best(scores, lambda r, c: products(wanted[r], v[c]), ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(names[rows]), pa.array(ids[columns]), pa.array(leaf[columns]), pa.array(found)], names=["query_id", "id", "leaf", "score"])

    return search


def calibrated(tree: Tree, placed: DataFrame, queries: tuple[np.ndarray, np.ndarray], width: int, k: int, recall: float) -> int:
    """Leaves to visit so that sample queries find the share ``recall`` of their true ``k`` neighbours."""
    names, wanted = queries
    leaves = int(tree.leaf.max()) + 1
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("id"))
    near = placed.mapInArrow(_brute(queries, width, k), "query_id long, id long, leaf long, score double")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaf").toPandas()
    if near.empty:
        return leaves
    rank = tree.visits(wanted, leaves).argsort(1)
    sought = rank[np.argsort(names)[np.searchsorted(np.sort(names), near["query_id"])], near["leaf"]]
    visits = 1
    while (sought < visits).mean() < recall:
        visits += 1
    return visits


def _router(tree, spots: dict[int, Spot], width: int, visits: int):
    """Tiles that each query visits, with a bit for each of the tile's leaves that it wants."""

    @F.arrow_udf("array<struct<tile: long, leaves: long>>")
    def route(vectors: pa.Array) -> pa.Array:
        length = vectors.value_lengths().to_numpy(zero_copy_only=False)
        leaves = np.full((len(vectors), visits), -1)
        own = np.flatnonzero(length == width)
        if len(own):
            leaves[own] = tree.value.visits(matrix(vectors.take(pa.array(own)), width), visits)
        out = []
        for size, row in zip(length.tolist(), leaves.tolist(), strict=True):
            wanted: dict[int, int] = {}
            for leaf in row if size == width else [-size]:
                if spot := spots.get(leaf):
                    for tile in range(spot.tile, spot.tile + spot.parts):
                        wanted[tile] = wanted.get(tile, 0) | 1 << spot.number
            out.append([{"tile": tile, "leaves": bits} for tile, bits in wanted.items()])
        return pa.array(out, pa.list_(pa.struct([("tile", pa.int64()), ("leaves", pa.int64())])))

    return route


def _searcher(k: int):
    """Rows come tile by tile, vectors before queries: a task holds one tile and lets the queries pass."""

    def meet(ids: np.ndarray, number: np.ndarray, tile: np.ndarray, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        edges = np.searchsorted(number, np.arange(SHARING + 1))
        step = max(1, (1 << 23) // len(ids))
        for low in range(0, len(queries), step):
            part = queries.slice(low, step)
            names, bits = part["id"].to_numpy(), part["mark"].to_numpy()
            wanted = matrix(part["v"], tile.shape[1])
            scores = np.full((len(names), len(ids)), -np.inf)
            for leaf in np.flatnonzero(np.diff(edges)).tolist():
                rows = np.flatnonzero(bits >> leaf & 1)
                scores[rows, edges[leaf] : edges[leaf + 1]] = wanted[rows] @ tile[edges[leaf] : edges[leaf + 1]].T
            scores[names[:, None] == ids] = -np.inf
            rows, columns, found = best(scores, lambda r, c: products(wanted[r], tile[c]), ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(names[rows]), pa.array(ids[columns]), pa.array(found)], names=["query_id", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, held = None, [], None
        for batch in batches:
            kind = np.column_stack((batch["tile"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)))
            edges = [0, *(np.flatnonzero((kind[1:] != kind[:-1]).any(1)) + 1).tolist(), len(kind)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if low == high:
                    continue
                rows = batch.slice(low, high - low)
                if kind[low, 0] != at:
                    at, parts, held = kind[low, 0], [], None
                if not kind[low, 1]:
                    width = len(rows["v"][0])
                    parts.append((rows["id"].to_numpy(), rows["mark"].to_numpy(), matrix(rows["v"], width)))
                elif parts:
                    if held is None:
                        ids, number, tile = (np.concatenate(x) for x in zip(*parts, strict=True))
                        order = np.argsort(number, kind="stable")
                        held = ids[order], number[order], tile[order]
                    yield from meet(*held, rows)

    return search


def search(
    vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding", sample: int = 32_768, tried: int = 384
) -> DataFrame:
    """About ``recall`` of each query's ``k`` best other vectors by inner product, with exact scores.

    ``queries`` says which rows are queries. The tree is fitted to about ``sample``
    vectors and holds all; the leaves to visit are measured with about ``tried``
    queries. Both samples are taken by a hash of the id.

    Returns ``query_id``, ``rank`` (from 1), the partner's id under the name of
    ``vec_id``, and ``score``; ties go to the smaller id. Ids are whole numbers. Rows
    without one take no part, nor do vectors that are null, empty or zero or have
    null or non-finite components. Vectors only meet others of their length; the
    tree serves the most common length, others are compared with all of theirs.
    Repeated rows count once. Of equal vectors only the ``k + 1`` with the smallest
    ids can be among the best, so the others are left out as partners.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(vec_id).isNotNull() & finite(vector) & F.exists(vector, lambda x: x != 0))
    rows = usable.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), queries.alias("asks"))
    asked = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    same = Window.partitionBy(F.xxhash64("v"), "v").orderBy("id")
    few = rows.select("id", "v").withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
    few = few.withColumn("before", F.lag("id").over(same)).where(~F.col("before").eqNullSafe(F.col("id"))).select("id", "v")
    few = stored(few, "distinct-vectors")

    lengths = few.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, count = lengths or (1, 0)
    main = F.size("v") == width
    number_asked = asked.count()

    def some(frame: DataFrame, wanted: int, of: int) -> tuple[np.ndarray, np.ndarray]:
        chance = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, wanted / max(1, of)))
        found = frame.where(main & chance).select("id", "v").orderBy("id").toArrow().combine_chunks()
        return found["id"].to_numpy(), matrix(found["v"].combine_chunks(), width)

    tree = grow(some(few, sample, count)[1])
    shared = spark.sparkContext.broadcast(tree)
    placed = stored(few.select("id", "v", _placer(shared, width)("v").alias("leaf")), "placed-vectors")
    visits = calibrated(tree, placed, some(asked, tried, number_asked), width, k, recall)

    spots = tiles(dict(placed.groupBy("leaf").count().collect()))
    lanes = max(1, -(-number_asked // ASKED))
    found = [(leaf, *spot) for leaf, spot in spots.items()]
    where = F.broadcast(spark.createDataFrame(found, "leaf long, tile long, parts long, mark long"))
    tile = F.col("tile") + F.pmod(F.xxhash64("id"), F.col("parts"))
    held = placed.join(where, "leaf").select(tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.lit(False).alias("asks"), "id", "mark", "v")
    lane = F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int")
    asking = asked.select("id", "v", F.inline(_router(shared, spots, width, visits)("v"))).select("tile", lane.alias("lane"), F.lit(True).alias("asks"), "id", F.col("leaves").alias("mark"), "v")
    dealt = held.unionByName(asking).withColumn("tile", F.col("tile") * lanes + F.col("lane")).drop("lane")
    met = dealt.repartition("tile").sortWithinPartitions("tile", "asks").mapInArrow(_searcher(k), "query_id long, id long, score double")
    ranked = met.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("id")))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(vec_id), "score")
