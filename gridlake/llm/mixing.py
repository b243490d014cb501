"""Mix sources to target weights: how often each document's words are taken."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.shared import stored

WEIGHTS = (1.0, 2.0, 3.0)


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague: each seat goes to the highest quotient weight / (2 * seats so far + 1).

    Rounding the exact shares gives the result for some number of seats near
    the one asked for; the next highest quotients make up the difference.
    Ties go to the earlier entry.
    """
    total = weights.sum()
    if seats <= 0 or total <= 0:
        return np.zeros(len(weights), np.int64)
    got = np.floor(weights / total * seats + 0.5).astype(np.int64)
    missing = seats - int(got.sum())
    step = 1 if missing > 0 else -1
    quotient = lambda i: weights[i] / (2 * got[i] + step)
    queue = [(-step * quotient(i), step * i) for i in range(len(weights)) if weights[i] > 0 and (step > 0 or got[i])]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        i = step * heapq.heappop(queue)[1]
        got[i] += step
        if step > 0 or got[i]:
            heapq.heappush(queue, (-step * quotient(i), step * i))
    return got


def targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Share out the sum of ``sizes`` by weight, none above ``most`` times its size."""
    out, left, open_ = np.zeros(len(sizes)), float(sizes.sum()), np.ones(len(sizes), bool)
    while open_.any() and left > 0:
        share = left * weights / weights[open_].sum()
        full = open_ & (share >= most * sizes)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = most * sizes[full]
        left -= out[full].sum()
        open_ &= ~full
    return out


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most: int = 3,
    block_words: int = 16,
    shard_words: int = 5_000_000,
    seed: int = 42,
) -> DataFrame:
    """Decide how many words of each document a mix takes, repeats counted.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating. Each
    source's words are laid out in seeded order in shards of about
    ``shard_words`` and cut into blocks of ``block_words``. Blocks are
    apportioned to sources by their targets, and within a source to its shards
    by size; a shard gives whole rounds of its blocks first, then the first
    blocks of the order. No document is taken more than ``most`` times.

    Returns each input row as struct ``row``, with ``size`` (words),
    ``source_size``, ``target`` (words wanted from its source) and ``taken``.
    Null and empty texts have size 0 and nothing taken. Repeated rows count
    as documents of their own; where a round ends at copies, each gives an equal part.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    place = F.struct(F.xxhash64(F.lit(seed), F.col(doc_id)).alias("hash"), F.col(doc_id).alias("id"), words.alias("size"))
    sized = stored(docs.select(F.col(source).cast("string").alias("name"), place.alias("place")), "document-sizes")
    totals = sized.groupBy("name").agg(F.sum("place.size").alias("source_size"))

    def plan(rows: pa.Table) -> pa.Table:
        names, sizes = rows["name"].to_pylist(), rows["source_size"].to_numpy()
        order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
        wanted = targets(sizes[order].astype(float), np.resize(np.array(WEIGHTS), len(order)), most)
        blocks = apportion(wanted, round(float(sizes.sum()) / block_words))
        return pa.table({"name": pa.array([names[i] for i in order], pa.string()), "source_size": sizes[order], "target": wanted, "blocks": blocks})

    # One row a source; the hot part, the documents, never meets in one task.
    sources = stored(totals.groupBy().applyInArrow(plan, "name string, source_size long, target double, blocks long"), "source-targets")

    def in_shards(frame: DataFrame) -> DataFrame:
        """Add each document's source and shard; ``place`` says where it stands in the shard."""
        shard = F.pmod(F.xxhash64("place.id", F.lit(seed)), 1 + F.floor(F.col("source_size") / shard_words))
        named = sources.withColumnRenamed("name", "of")
        return frame.join(named, F.col("name").eqNullSafe(F.col("of"))).drop("of").withColumn("shard", shard)

    def deal(rows: pa.Table) -> pa.Table:
        sizes = rows["shard_size"].to_numpy()
        quota = np.minimum(apportion(sizes.astype(float), rows["blocks"][0].as_py()) * block_words, most * sizes)
        return rows.select(["name", "shard", "shard_size"]).append_column("quota", pa.array(quota, pa.int64()))

    placed = in_shards(sized)
    by_size = placed.groupBy("name", "shard", "blocks").agg(F.sum("place.size").alias("shard_size"))
    quotas = by_size.groupBy("name").applyInArrow(deal, "name string, shard long, shard_size long, quota long")
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    quotas = quotas.select(F.col("name").alias("of"), F.col("shard").alias("part"), rounds.alias("rounds"), (F.col("quota") - rounds * F.col("shard_size")).alias("rest"))
    dealt = F.col("name").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part"))

    # Where each shard's last, incomplete round ends: at one document, or at the copies of one row.
    order = Window.partitionBy("name", "shard").orderBy("place")
    laid = placed.groupBy("name", "shard", "place").agg(F.count("*").alias("copies")).withColumn("own", F.col("copies") * F.col("place.size"))
    laid = laid.withColumn("before", F.sum("own").over(order) - F.col("own")).join(quotas, dealt)
    last = laid.where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("own")))
    last = last.select("of", "part", F.col("place").alias("last"), F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("left"))
    ends = stored(quotas.join(last.withColumnsRenamed({"of": "of2", "part": "part2"}), F.col("of").eqNullSafe(F.col("of2")) & (F.col("part") == F.col("part2")), "left"), "shard-ends")

    # One narrow row a shard goes to the documents, whose texts stay where they are.
    whole = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("name"), place.alias("place"))
    size = F.col("place.size")
    rest = F.when(F.col("place") < F.col("last"), size).when(F.col("place") == F.col("last"), F.col("left")).otherwise(0)
    return in_shards(whole).join(ends, dealt).select("row", size.alias("size"), "source_size", "target", (F.col("rounds") * size + rest).cast("long").alias("taken"))
