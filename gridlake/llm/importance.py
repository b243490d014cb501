"""Draw documents whose word runs look like a target's: importance resampling over hashed features.

A feature is a run of one to three words; its bucket is its CRC-32 modulo the
number of buckets. Checksums of frequent words and pairs are worked out once and
sent to all tasks. For everything else they are put together from the checksums
of the words, since the CRC of a joined text follows from those of its parts.
Either way every feature counts in its exact bucket.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.shared import stored
from gridlake.llm.text import LOWER_ALNUM, Words, byte_column, mixed, row_blocks, words

RUNS = 3
#: Words handled at a time.
STEP = 1 << 18
#: Table slots for frequent words and pairs, as powers of two.
WORD_BITS, PAIR_BITS = 16, 18
#: What comes so often in a block of this many bytes is a candidate for the tables.
OFTEN, COUNTED = 16, 8 << 20
_SPACE = np.uint32(zlib.crc32(b" "))
_BASE = np.uint64(0x9E3779B97F4A7C15)


@cache
def _zeros(power: int) -> np.ndarray:
    """What ``2**power`` zero bytes make of a checksum, as a table for each of its four bytes."""
    if power:
        half = _zeros(power - 1)
        return _through(half, half.ravel()).reshape(4, 256)
    unit = np.arange(256, dtype=np.uint32)
    table = unit.copy()
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return np.stack([table, unit, unit << 8, unit << 16]).astype(np.uint32)


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def joined(crc: np.ndarray, other: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums of texts put together, from those of both parts and the second one's length in bytes."""
    crc = crc.copy()
    for power in range(int(size.max(initial=0)).bit_length()):
        at = np.flatnonzero(size >> power & 1)
        crc[at] = _through(_zeros(power), crc[at])
    return crc ^ other


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of each two neighbouring words."""
    return mixed(hashes[:-1] * _BASE + hashes[1:])


class Table(NamedTuple):
    """Checksums by hash. Each slot holds one entry, the most frequent of those that fall there."""

    hash: np.ndarray
    crc: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The checksums, and which of them are held here."""
        slot = hashes >> np.uint64(64 - (len(self.hash).bit_length() - 1))
        return self.crc[slot], self.hash[slot] == hashes


def table(hashes: np.ndarray, crc: np.ndarray, n: np.ndarray, bits: int) -> Table:
    out = Table(np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.uint32))
    order = np.argsort(n, kind="stable")
    slot = hashes[order] >> np.uint64(64 - bits)
    out.hash[slot], out.crc[slot] = hashes[order], crc[order]
    return out


def word_checksums(frequent: Table, values: np.ndarray, found: Words, low: int, high: int) -> np.ndarray:
    """CRC-32 of each word from ``low`` to ``high``: looked up, or taken once for each rarer word."""
    hashes = found.hash[low:high]
    crc, held = frequent.find(hashes)
    rare = np.flatnonzero(~held)
    _, first, which = np.unique(hashes[rare], return_index=True, return_inverse=True)
    spans = zip(found.start[low:high][rare[first]].tolist(), found.end[low:high][rare[first]].tolist(), strict=True)
    own = np.fromiter((zlib.crc32(LOWER_ALNUM[values[a:b]]) for a, b in spans), np.uint32, len(first))
    crc[rare] = own[which]
    return crc


def checksums(tables: tuple[Table, Table], values: np.ndarray, found: Words) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For steps of words: the first word's number, and checksums of the runs of 1, 2 and 3 words from each on.

    Runs may reach into the next text; the last words have shorter lists.
    """
    frequent_words, frequent_pairs = tables
    for low in range(0, len(found.hash), STEP):
        high = min(low + STEP + RUNS - 1, len(found.hash))
        crc = word_checksums(frequent_words, values, found, low, high)
        size = found.end[low:high] - found.start[low:high]
        spaced = joined(np.full(len(crc), _SPACE), crc, size)
        pairs, held = frequent_pairs.find(pair_hashes(found.hash[low:high]))
        rare = np.flatnonzero(~held)
        pairs[rare] = joined(crc[rare], spaced[rare + 1], size[rare + 1] + 1)
        triples = joined(pairs[:-1], spaced[2:], size[2:] + 1)
        yield low, [x[:STEP] for x in (crc, pairs, triples)]


def _blocks(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    values, offsets = byte_column(column)
    for low, high in row_blocks(offsets, size):
        part = values[offsets[low] : offsets[high]]
        yield low, high, part, words(part, offsets[low : high + 1] - offsets[low], LOWER_ALNUM)


def _often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (kind 1) and pairs (kind 2) that are frequent in some block, with checksums and counts."""
    empty = table(np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0), 1)
    for batch in batches:
        for _, _, values, found in _blocks(batch.column(0), COUNTED):
            for kind, hashes in enumerate((found.hash, pair_hashes(found.hash)), 1):
                names, first, n = np.unique(hashes, return_index=True, return_counts=True)
                keep = n >= OFTEN
                names, first, n = names[keep], first[keep], n[keep]
                # The runs at these places, as short texts of their own.
                at = (first[:, None] + np.arange(kind)).ravel()
                few = Words(found.start[at], found.end[at], found.hash[at], np.zeros(1, np.int64))
                crc = np.concatenate([c[kind - 1] for _, c in checksums((empty, empty), values, few)] or [np.empty(0, np.uint32)])[::kind]
                arrays = [pa.array(np.full(len(n), kind, np.int32)), pa.array(names.view(np.int64)), pa.array(crc.astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(arrays, names=["kind", "hash", "crc", "n"])


def frequent(texts: DataFrame) -> tuple[Table, Table]:
    """Tables of the most frequent words and pairs of all texts, of fixed size whatever the data."""
    counted = stored(texts.mapInArrow(_often, "kind int, hash long, crc long, n long").groupBy("kind", "hash", "crc").agg(F.sum("n").alias("n")), "frequent-runs")
    sizes = counted.groupBy("kind", F.floor(F.log2("n")).alias("power")).count().collect()
    out = []
    for kind, bits in ((1, WORD_BITS), (2, PAIR_BITS)):
        held, least = 0, 1 << 62
        for _, power, count in sorted((s for s in sizes if s["kind"] == kind), key=lambda s: -s["power"]):
            held += count
            if held > 1 << bits:
                break
            least = 1 << power
        top = counted.where((F.col("kind") == kind) & (F.col("n") >= least)).toArrow()
        out.append(table(top["hash"].to_numpy().view(np.uint64), top["crc"].to_numpy().astype(np.uint32), top["n"].to_numpy(), bits))
    return out[0], out[1]


def _features(tables, buckets: int, column: pa.Array) -> Iterator[tuple[int, int, Words, Iterator[tuple[int, np.ndarray]]]]:
    """For blocks of texts: row range, words, and steps of bucket numbers (runs x words); ``buckets`` where a text has no such run."""

    def steps(values: np.ndarray, found: Words) -> Iterator[tuple[int, np.ndarray]]:
        end = np.repeat(found.first[1:], np.diff(found.first))
        for low, runs in checksums(tables.value, values, found):
            out = np.full((RUNS, len(runs[0])), buckets)
            for i, crc in enumerate(runs):
                whole = np.arange(low, low + len(crc)) + i < end[low : low + len(crc)]
                out[i, : len(crc)] = np.where(whole, crc % np.uint32(buckets), buckets)
            yield low, out

    for low, high, values, found in _blocks(column, 1 << 20):
        yield low, high, found, steps(values, found)


def bucket_counts(texts: DataFrame, tables, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for _, _, _, steps in _features(tables, buckets, batch.column(0)):
                for _, found in steps:
                    total += np.bincount(found.ravel(), minlength=buckets + 1)
        at = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["bucket", "n"])

    found = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight: a thousand times the log ratio of its shares."""
    rest, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    ratios = ((target + 1.0) * (all_source + rest)) / ((source + 1.0) * (all_target + rest))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios.tolist()], np.int64)


def _weigher(tables, gain, buckets: int):
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        worth = np.append(gain.value, 0)
        n, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for low, high, found, steps in _features(tables, buckets, texts):
            total = np.zeros(len(found.hash) + 1, np.int64)
            for at, runs in steps:
                total[at + 1 : at + 1 + runs.shape[1]] = worth[runs].sum(0)
            np.cumsum(total, out=total)
            n[low:high], weight[low:high] = np.diff(found.first), np.diff(total[found.first])
        features = sum(np.maximum(n - i, 0) for i in range(RUNS))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(features), pa.array(weight)], ["n_words", "n_features", "weight"])

    return weigh


def _ranked(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Rank the best ``percent`` of the documents long enough; the others' rank is null.

    Scores are dealt over tasks by range, so that a document's rank is its place
    within its range plus the size of the ranges before it.
    """
    enough = F.col("n_words") >= least_words
    entrants = scored.where(enough)
    drawn = entrants.count() * percent // 100
    dealt = stored(entrants.repartitionByRange(F.desc("score"), F.asc("id")).withColumn("part", F.spark_partition_id()), "score-ranges")
    offsets, before = [], 0
    for part, count in sorted(dealt.groupBy("part").count().collect()):
        if before < drawn:
            offsets.append((part, before))
        before += count
    offsets = F.broadcast(scored.sparkSession.createDataFrame(offsets, "part int, before long"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), F.asc("id"))) + F.col("before")
    top = dealt.join(offsets, "part").withColumn("place", place).withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")))
    rest = dealt.join(offsets, "part", "left_anti").unionByName(scored.where(~enough), allowMissingColumns=True)
    return top.drop("before", "place").unionByName(rest, allowMissingColumns=True)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents, those like the texts of ``target`` most likely.

    Words are lower-cased runs of letters and digits. A document's weight sums up
    the gains of all its features; its score adds Gumbel noise that depends on
    ``seed`` and its id only, which makes the highest scores a draw without
    replacement. Documents of fewer than ``least_words`` words are never drawn.

    Returns for every document its id, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1; null if it isn't drawn); ties go to the
    smaller id. Null and empty texts have no features and weight 0. Repeated rows
    are documents of their own with equal scores. A missing id gives no score.
    With nothing in ``target`` rare features weigh most.
    """
    context = docs.sparkSession.sparkContext
    corpus, wanted = (x.select(F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data")) for x in (docs, target))
    tables = context.broadcast(frequent(corpus))
    gain = context.broadcast(gains(bucket_counts(corpus, tables, buckets), bucket_counts(wanted, tables, buckets)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    weighed = docs.select(F.col(doc_id).alias("id"), _weigher(tables, gain, buckets)(F.col(text).cast("binary")).alias("found")).select("id", "found.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance-scores")
    return _ranked(scored, least_words, percent).select(F.col("id").alias(doc_id), "n_words", "n_features", "weight", "score", F.col("rank").cast("long"))
