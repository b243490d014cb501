"""Split texts into runs so that equal windows always meet: the groundwork of repeat search.

A window is a fixed number of consecutive units (bytes or words). Its anchor
is the short gram in it with the smallest hash. Equal windows have equal
anchors at the same place, so windows only need comparing with those of the
same anchor, lined up there. A run is a row of neighbouring windows that share
an anchor; a text has about one run for every half window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.shared import kept
from gridlake.llm.text import mixed, span_hashes

STEP = 1 << 19
#: The most frequent anchors, and over how many lanes of texts the runs of each are dealt.
FREQUENT, LANES = 1000, 64
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Runs by first window, number of windows and place of the anchor, with hashes of anchor and content."""

    start: np.ndarray
    count: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def find_runs(units: np.ndarray, edges: np.ndarray, window: int, gram: int) -> Runs:
    """Runs of all texts whose units lie between ``edges``; ``gram`` is a power of two.

    Long inputs are taken in steps, which may split a run but loses no window.
    """
    parts = []
    for low in range(0, max(0, len(units) - window + 1), STEP):
        block = units[low : low + STEP + window - 1]
        h, span = block, 1
        while span < gram:
            h, span = h[:-span] * np.uint64(pow(_BASE, span, 1 << 64)) + h[span:], 2 * span
        h = mixed(h)
        least = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
        width, span = window - gram + 1, 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < width:
            least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        place = (least & _PLACE).astype(np.int64)
        first = np.arange(low, low + len(place))
        end = edges[np.searchsorted(edges, first, "right").clip(max=len(edges) - 1)]
        place[first + window > end] = -1
        start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        count = np.diff(np.append(start, len(place)))
        real = place[start] >= 0
        start, count = start[real], count[real]
        at = place[start]
        content = span_hashes(block, start, start + count + window - 1) ^ mixed((at - start).astype(np.uint64))
        parts.append(Runs(start + low, count, at + low, h[at], content))
    if not parts:
        none = np.empty(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    return Runs(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def text_key(text: str) -> list:
    """Columns that name a text by its content: 64 bits of hash and its length in bytes."""
    return [F.xxhash64(F.col(text)).alias("text_hash"), F.octet_length(F.col(text)).alias("n_bytes")]


KEY = ["text_hash", "n_bytes"]


def distinct_texts(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """One row for each distinct text of a batch (text_hash, n_bytes, owner, ...), that of the least owner, and how many had it.

    Runs of copies are found and shuffled once a batch, not once a copy.
    """
    name, size, owner = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
    order = np.lexsort((owner, size, name))
    new = (name[order][1:] != name[order][:-1]) | (size[order][1:] != size[order][:-1])
    first = np.flatnonzero(np.concatenate(([True], new))) if len(order) else order
    if len(first) == len(batch):
        return batch, np.ones(len(batch), np.int64)
    return batch.take(pa.array(order[first])), np.diff(np.append(first, len(order)))


def repeated_runs(runs: DataFrame) -> DataFrame:
    """Runs whose anchor occurs more than once, one row for each place in a distinct text.

    ``copies`` counts the texts that have it, and ``owner``, if the runs have
    that column, is the least of their owners. Runs come summed up for each batch
    of texts, so a large group of copies is small before it meets at its anchors.
    """
    common = kept(runs.groupBy("anchor").agg(F.sum("copies").alias("n"), F.count("*").alias("rows")).where("n > 1").select("anchor", "rows"))
    # Any anchor behind the most frequent ones has less than a thousandth of all runs, so one task can take it.
    frequent = F.broadcast(common.orderBy(F.desc("rows"), "anchor").limit(FREQUENT).select("anchor", F.lit(LANES).alias("lanes")))
    lanes = F.coalesce("lanes", F.lit(1))
    wanted = common.join(frequent, "anchor", "left").select("anchor", F.explode(F.sequence(F.lit(0), lanes - 1)).alias("lane"))
    dealt = runs.join(frequent, "anchor", "left").withColumn("lane", F.pmod("text_hash", lanes).cast("int")).drop("lanes")
    places = [c for c in runs.columns if c not in ("owner", "copies")]
    owner = [F.min("owner").alias("owner")] if "owner" in runs.columns else []
    found = dealt.join(wanted, ["anchor", "lane"], "left_semi")
    return kept(found.groupBy("lane", *places).agg(F.sum("copies").alias("copies"), *owner).drop("lane"))


def distinct_contents(repeated: DataFrame) -> DataFrame:
    """One row for each distinct content of an anchor, with one place where it stands."""
    place = F.min(F.struct(*KEY, "at", "size", "start", "count", "left")).alias("place")
    return repeated.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"), F.min("owner").alias("owner"), place)


def pieces(contents: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The text of every content whose anchor has others too: only these need comparing."""
    several = contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = contents.join(several, "anchor", "left_semi").select("anchor", "content", "owner", "place.*")
    wanted = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "content", "owner", "at", "size", "start", "count", "left")).alias("wanted"))
    texts = docs.select(*text_key(text), F.col(text).cast("binary").alias("data")).groupBy(*KEY).agg(F.first("data").alias("data"))
    found = texts.join(wanted, KEY).select("data", F.explode("wanted").alias("w")).select("w.*", F.expr("substring(data, cast(w.at as int) + 1, cast(w.size as int))").alias("piece"))
    return found.select("anchor", "content", "owner", "count", "left", "piece")


def by_anchor(batches: Iterator, limit: int) -> Iterator:
    """Regroup Arrow batches sorted by anchor into tables that never split an anchor, of ``limit`` rows or more."""
    waiting, rows = [], 0
    for batch in batches:
        if not len(batch):
            continue
        anchors = batch.column(0).to_numpy()
        while rows >= limit or rows + len(batch) >= limit:
            # Cut at the first change of anchor at or after the limit.
            last = waiting[-1].column(0)[-1].as_py() if waiting else anchors[0]
            changes = np.flatnonzero(np.concatenate(([last], anchors[:-1])) != anchors)
            changes = changes[(changes + rows >= limit) & ((changes > 0) | (rows > 0))]
            if not len(changes):
                break
            cut = int(changes[0])
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting, rows, batch, anchors = [], 0, batch.slice(cut), anchors[cut:]
            if not len(batch):
                break
        if len(batch):
            waiting.append(batch)
            rows += len(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)
