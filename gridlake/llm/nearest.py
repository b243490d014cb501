"""Exact top-k search by integer inner product, in tiles of queries and vectors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.vectors import finite

#: Scores that a task holds at once.
SCORES = 1 << 22


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while sums stay below 2**53, else in Python integers."""
    most = float(np.abs(queries.astype(float)).max()) * float(np.abs(tile.astype(float)).max()) * queries.shape[1]
    kind = np.float64 if most < 2**53 else object
    return queries.astype(kind) @ tile.astype(kind).T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores, ties to the smaller id; -inf never counts.

    An id that has the same score several times in a row takes one place.
    """
    order = np.argsort(ids, kind="stable")
    scores, ids = scores[:, order], ids[order]
    again = np.flatnonzero(np.isin(ids, ids[1:][ids[1:] == ids[:-1]]))
    if len(again):
        part = scores[:, again]
        rank = np.argsort(part, axis=1, kind="stable")
        rank = np.take_along_axis(rank, np.argsort(ids[again][rank], axis=1, kind="stable"), 1)
        ranked, names = np.take_along_axis(part, rank, 1), ids[again][rank]
        row, column = np.nonzero((ranked[:, 1:] == ranked[:, :-1]) & (names[:, 1:] == names[:, :-1]))
        scores[row, again[rank[row, column + 1]]] = -np.inf
    last = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    rows, columns = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
    found = scores[rows, columns]
    rank = np.lexsort((columns, -found, rows))
    rows, columns = rows[rank], columns[rank]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], order[columns[place < k]]


def _search(k: int):
    """Rows come tile by tile, vectors before queries: a task holds one tile and lets the queries pass."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, held = None, [], None
        for batch in batches:
            keys = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in ("width", "tile", "lane", "asks")])
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for low, high in pairwise([0, *edges.tolist(), len(keys)]):
                if low == high:
                    continue
                *key, asks = keys[low].tolist()
                if key != at:
                    at, parts, held = key, [], None
                ids, rows = batch["id"].to_numpy()[low:high], _matrix(batch["v"].slice(low, high - low), key[0])
                if not asks:
                    parts.append((ids, rows))
                elif parts:
                    held = held or tuple(map(np.concatenate, zip(*parts, strict=True)))
                    yield from _meet(ids, rows, *held, k)

    return search


def _meet(names: np.ndarray, wanted: np.ndarray, ids: np.ndarray, tile: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` rows of a tile for each query, with a bounded matrix of scores at a time."""
    limits = np.iinfo(np.int64)
    step = max(1, SCORES // len(ids))
    for low in range(0, len(names), step):
        some = names[low : low + step]
        scores = _products(wanted[low : low + step], tile)
        scores[some[:, None] == ids] = -np.inf
        rows, columns = best(scores, ids, k)
        found = [min(max(int(v), limits.min), limits.max) for v in scores[rows, columns]]
        yield pa.RecordBatch.from_arrays([pa.array(some[rows]), pa.array(ids[columns]), pa.array(found, pa.int64())], names=["query_id", "id", "score"])


def top_k(vectors: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", scale: float = 1024, tile: int = 1 << 16, lane: int = 1 << 18) -> DataFrame:
    """Each query's ``k`` best other vectors by inner product of floor(scale * x).

    ``queries`` says which rows are queries. The vectors are dealt into tiles of
    about ``tile`` rows, and the queries into lanes of about ``lane``. Each lane
    passes by each tile in one task, which keeps at most ``k`` rows a query.
    These lists are merged in two steps.

    Returns ``query_id``, ``rank`` (from 1), the partner's id under the name of
    ``vec_id``, and ``score``; ties go to the smaller id. Ids are whole numbers.
    Rows without one, null or empty vectors and vectors with null or non-finite
    components take no part. Vectors only meet others of their length. Scores
    beyond a long are held at its limits. Repeated rows count once.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(F.col(vec_id).isNotNull() & finite(vector) & (F.size(vector) > 0))
    rows = usable.select(F.col(vec_id).cast("long").alias("id"), whole.alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    number, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    tiles, lanes = max(1, -(-number // tile)), max(1, -(-asking // lane))

    def dealt(frame: DataFrame, tile: Column, lane: Column, asks: bool) -> DataFrame:
        return frame.select("id", "v").distinct().select(F.size("v").alias("width"), tile.alias("tile"), lane.alias("lane"), F.lit(asks).alias("asks"), "id", "v")

    part = lambda parts: F.pmod(F.xxhash64("id", "v"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    both = dealt(rows, part(tiles), every(lanes), False).unionByName(dealt(rows.where("asks"), every(tiles), part(lanes), True))
    keys = ["width", "tile", "lane"]
    met = both.repartition(*keys).sortWithinPartitions(*keys, "asks").mapInArrow(_search(k), "query_id long, id long, score long")

    order = [F.desc("score"), F.asc("id")]
    some = met.distinct().withColumn("part", F.pmod(F.xxhash64("id"), F.lit(16)))
    some = some.withColumn("place", F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*order))).where(F.col("place") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(vec_id), "score")
