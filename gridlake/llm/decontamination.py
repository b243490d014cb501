"""Find evaluation items inside training documents and remove what they touch."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.shared import kept
from gridlake.llm.text import LOWER_ALNUM, Words, byte_column, merged, rolling, row_blocks, words

FOUND = "struct<n_words: long, n_hit: long, spans: array<struct<start: long, stop: long>>, items: array<string>>"


class Windows:
    """Normalised word windows of a set of items: for each window length, sorted hashes and where the windows start."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int):
        values, offsets = byte_column(texts)
        self.ids, self.text, self.words = ids, LOWER_ALNUM[values], words(values, offsets, LOWER_ALNUM)
        count = np.diff(self.words.first)
        width = np.repeat(np.minimum(window, count), count)
        left = np.repeat(self.words.first[1:], count) - np.arange(len(width))
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, int, np.ndarray]] = {}
        for size in np.unique(width).tolist():
            at = np.flatnonzero((width == size) & (left >= size))
            hashes = rolling(self.words.hash, size)[at]
            order = np.argsort(hashes, kind="stable")
            # A table of the leading bits rules out almost every other window before the exact lookup.
            bits = min(25, len(at).bit_length() + 3)
            table = np.zeros(1 << bits, bool)
            table[hashes >> np.uint64(64 - bits)] = True
            self.lists[size] = hashes[order], at[order], bits, table

    def _owners(self, text: list[bytes], at: np.ndarray) -> set[str | None]:
        """The items that have these words, among windows of the same hash."""
        size, start, end = len(text), self.words.start, self.words.end
        same = [i for i in at.tolist() if self.text[start[i] : end[i + size - 1]].tobytes().split() == text]
        return {self.ids[i] for i in (np.searchsorted(self.words.first, same, "right") - 1).tolist()}

    def hits(self, values: np.ndarray, found: Words) -> list[tuple[int, int, set[str | None]]]:
        """Every occurrence: its first word, the word after its last, and the items that have it."""
        hits = []
        text_end = np.repeat(found.first[1:], np.diff(found.first))
        for width, (hashes, starts, bits, table) in self.lists.items():
            seen = rolling(found.hash, width)
            at = np.flatnonzero(table[seen >> np.uint64(64 - bits)])
            at = at[at + width <= text_end[at]]
            low, high = np.searchsorted(hashes, seen[at]), np.searchsorted(hashes, seen[at], "right")
            known: dict[bytes, set[str | None]] = {}
            for i, a, b in zip(*(x[low < high].tolist() for x in (at, low, high)), strict=True):
                text = LOWER_ALNUM[values[found.start[i] : found.end[i + width - 1]]].tobytes().split()
                name = b" ".join(text)
                if name not in known:
                    known[name] = self._owners(text, starts[a:b])
                if known[name]:
                    hits.append((i, i + width, known[name]))
        return hits


def _scan(windows: Broadcast[Windows]):
    """Hit words and items of each text, added to those of earlier blocks of windows."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        values, offsets = byte_column(texts)
        rows = []
        earlier = before.to_pylist() if before.null_count < len(before) else [None] * len(before)
        for low, high in row_blocks(offsets):
            part = values[offsets[low] : offsets[high]]
            found = words(part, offsets[low : high + 1] - offsets[low], LOWER_ALNUM)
            spans, owners = defaultdict(list), defaultdict(set)
            hits = windows.value.hits(part, found)
            text_of = np.searchsorted(found.first, [i for i, _, _ in hits], "right") - 1
            for (start, stop, who), k in zip(hits, text_of.tolist(), strict=True):
                spans[k].append((start - int(found.first[k]), stop - int(found.first[k])))
                owners[k] |= who
            for k, n in enumerate(np.diff(found.first).tolist()):
                old = earlier[low + k]
                if old:
                    spans[k] += [(s["start"], s["stop"]) for s in old["spans"]]
                    owners[k] |= set(old["items"])
                hit = merged(spans[k]) if k in spans else []
                rows.append((n, sum(b - a for a, b in hit), [{"start": a, "stop": b} for a, b in hit], sorted(owners[k] - {None}) if hit else []))
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        types = {"n_words": pa.int64(), "n_hit": pa.int64(), "spans": pa.list_(span), "items": pa.list_(pa.string())}
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    return scan


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    one_in: int = 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find every occurrence of a benchmark item's word window in the documents.

    Words are runs of letters and digits, lower-cased. A window is ``window``
    consecutive words of an item; a shorter item is one window. A document is
    contaminated if at least one in ``one_in`` of its words lies in an occurrence.

    Returns each input row as struct ``row``, with ``n_words``, ``n_hit``,
    ``spans`` (hit word ranges), ``items`` (ids found, sorted as strings) and
    ``contaminated``. Null and empty texts have no words and no hits; items
    with null or empty text match nothing; items sharing an id count once. Words of
    an item without an id are hit like any other, but ``items`` can't list it.

    The windows are broadcast in blocks of about ``block_bytes`` of item text.
    A benchmark beyond one block takes one pass over the documents for each.
    """
    size = benchmark.agg(F.sum(F.octet_length(F.col(item_text)))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")).where(F.col("text").isNotNull())
    frame = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        windows = Windows(part["id"].to_pylist(), part["text"].combine_chunks(), window)
        scan = _scan(docs.sparkSession.sparkContext.broadcast(windows))
        frame = frame.select("row", scan(F.col("row")[text].cast("binary"), "found").alias("found"))
        if block + 1 < blocks:
            frame = kept(frame)
    hit, total = F.col("found.n_hit"), F.col("found.n_words")
    return frame.select("row", "found.*", ((hit > 0) & (one_in * hit >= total)).alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """Drop contaminated documents; the others keep their text, short quotes included."""
    return contamination(docs, benchmark, text, **options).where(~F.col("contaminated")).select("row.*")
