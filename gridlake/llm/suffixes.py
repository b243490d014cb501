"""Remove byte strings that occur elsewhere, by column-wise suffix sorting.

The transform of a collection of texts is built column by column, from right
to left: each round puts one more symbol in front of every text's suffix, and
the order of the suffixes and their common prefixes follow from the round
before. Only one column is needed at a time, so columns lie in a temporary
file and are read one after the other.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.runs import KEY, by_anchor, distinct_contents, distinct_texts, find_runs, pieces, repeated_runs, text_key
from gridlake.llm.text import byte_column, merged, mixed

GRAM = 32
IN_MEMORY = 64 << 20
PIECES = 30_000
RUN = "text_hash long, n_bytes int, copies int, at int, count int, left int, anchor long, content long"


def _columns(data: np.ndarray, offsets: np.ndarray, left: np.ndarray, before: int, width: int) -> np.ndarray:
    """Symbols by column, lined up at the anchors, as byte + 1; 0 where a text has none."""
    rows, cells = len(left), len(left) * width * 2
    out = np.zeros((width, rows), np.uint16) if cells <= IN_MEMORY else np.memmap(tempfile.TemporaryFile(), np.uint16, "w+", shape=(width, rows))
    for low in range(0, rows, 4096):
        high = min(low + 4096, rows)
        sizes = np.diff(offsets[low : high + 1])
        text = np.repeat(np.arange(high - low), sizes)
        column = np.arange(offsets[low], offsets[high]) - offsets[low:high][text] + (before - left[low:high])[text]
        part = np.zeros((width, high - low), np.uint16)
        part[column, text] = data[offsets[low] : offsets[high]].astype(np.uint16) + 1
        out[:, low:high] = part
    return out


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The minimum of values[low:high + 1] for each pair."""
    out = values[high]
    wide = np.flatnonzero(low < high)
    if len(wide):
        level, span = values, 1
        levels = np.log2(high[wide] - low[wide] + 1).astype(np.int64)
        for step in range(int(levels.max()) + 1):
            at = wide[levels == step]
            out[at] = np.minimum(level[low[at]], level[high[at] - span + 1])
            level, span = np.minimum(level[:-span], level[span:]) if len(level) > span else level, 2 * span
    return out


def repeated_windows(data: np.ndarray, offsets: np.ndarray, left: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """Which windows of each text also stand in another text of the collection.

    Texts are lined up at their anchors, ``left`` bytes from their start.
    Returns a table of start columns by texts, counted from the longest left part.
    """
    before = int(left.max())
    width = before + int((np.diff(offsets) - left).max())
    columns = _columns(data, offsets, left, before, width)
    rows = len(left)
    order, common = np.arange(rows), np.zeros(rows, np.int16)
    found = np.zeros((before + 1, rows), bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        step = np.argsort(symbols, kind="stable")
        symbols = symbols[step]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)) + 1
        longer = np.zeros(rows, np.int16)
        longer[same] = np.minimum(_least_between(common, step[same - 1] + 1, step[same]), 16000) + 1
        order, common = order[step], longer
        if column <= before:
            long = common >= window
            found[column, order] = long | np.append(long[1:], False)
    start = before - left
    at = np.arange(before + 1)[:, None]
    return found & (at >= start) & (at < start + count)


def _byte_runs(window: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = mixed(np.arange(1, 257, dtype=np.uint64))
        for whole in batches:
            batch, copies = distinct_texts(whole)
            values, offsets = byte_column(batch.column(3))
            step = 4 << 20
            row = 0
            while row < len(batch):
                high = max(row + 1, int(np.searchsorted(offsets, offsets[row] + step, "right")) - 1)
                part, edges = values[offsets[row] : offsets[high]], offsets[row : high + 1] - offsets[row]
                for low in range(0, max(1, len(part)), step):
                    found = find_runs(symbols[part[low : low + step + window - 1]], np.clip(edges - low, 0, None), window, GRAM)
                    text = np.searchsorted(edges, found.start + low, "right") - 1
                    at = (found.start + low - edges[text]).astype(np.int32)
                    names = [batch.column(i).take(pa.array(text + row)) for i in (0, 1)]
                    numbers = [copies[text + row].astype(np.int32), at, found.count.astype(np.int32), (found.place - found.start).astype(np.int32)]
                    hashes = [found.anchor.view(np.int64), found.content.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([*names, *map(pa.array, numbers + hashes)], names=[x.split()[0] for x in RUN.split(", ")])
                row = high

    return runs


def _compare(window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_anchor(batches, PIECES):
            table = table.combine_chunks()
            data, offsets = byte_column(table["piece"].chunk(0))
            left, count = table["left"].to_numpy().astype(np.int64), table["count"].to_numpy().astype(np.int64)
            found = repeated_windows(data, offsets, left, count, window)
            edges = np.diff(np.pad(found, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
            text, first = np.nonzero(edges == 1)
            last = np.nonzero(edges == -1)[1]
            shift = int(left.max()) - left[text]
            columns = [table["anchor"].to_numpy()[text], table["content"].to_numpy()[text], (first - shift).astype(np.int32), (last - shift).astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor", "content", "first", "last"])

    return compare


def repeated_spans(docs: DataFrame, text: str, window: int) -> DataFrame:
    """Byte spans covered by repeated windows, for each distinct text that has some."""
    rows = docs.where(F.octet_length(F.col(text)) >= window).select(*text_key(text), F.lit(0).alias("owner"), F.col(text).cast("binary").alias("data"))
    repeated = repeated_runs(rows.mapInArrow(_byte_runs(window), RUN))
    # In bytes a run's first window and its size follow from the rest, so they need no room in the shuffle.
    repeated = repeated.select("*", F.col("at").alias("start"), (F.col("count") + window - 1).alias("size"), F.lit(0).alias("owner"))
    contents = distinct_contents(repeated)
    compared = pieces(contents, docs, text).select("anchor", "content", "count", "left", "piece").repartition("anchor").sortWithinPartitions("anchor")
    partly = compared.mapInArrow(_compare(window), "anchor long, content long, first int, last int")
    wholly = contents.where("copies > 1").select("anchor", "content", F.lit(0).alias("first"), F.col("place.count").alias("last"))
    spans = repeated.join(wholly.unionByName(partly), ["anchor", "content"])
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + window - 1).alias("stop"))
    return spans.groupBy(*KEY).agg(F.collect_set(span).alias("spans"))


def _cut(whole_characters: bool):
    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, runs, kept = [], [], []
        for text, found in zip(texts, spans, strict=True):
            data = text.as_py() or b""
            gone = merged((s["start"], s["stop"]) for s in found.as_py() or ())
            stays = zip([0, *(stop for _, stop in gone)], [*(start for start, _ in gone), len(data)], strict=True)
            kept.append(b"".join(data[a:b] for a, b in stays) if gone else data)
            removed.append(len(data) - len(kept[-1]))
            if whole_characters:
                kept[-1] = kept[-1].decode("utf-8", "ignore").encode()
            runs.append(len(gone))
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"])

    return cut


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 200, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts anywhere else.

    Texts are taken as UTF-8 bytes. Overlapping occurrences and those in the
    same document count; strings are judged on the input, so every occurrence
    goes, the first included. Strings never cross documents.

    Returns each input row as struct ``row``, with ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (binary: the remaining bytes). A cut may
    go through a character; with ``whole_characters`` the rest of it is left out
    of ``kept`` too. Null and empty texts keep zero bytes.
    Repeated rows are copies of each other and lose all their windows.
    """
    rows = docs.select(F.struct("*").alias("row"), *text_key(text))
    found = rows.join(repeated_spans(docs, text, window), KEY, "left")
    return found.select("row", _cut(whole_characters)(F.col("row")[text].cast("binary"), "spans").alias("found")).select("row", "found.*")


def without_repeats(docs: DataFrame, text: str = "text", window: int = 200) -> DataFrame:
    """The documents with repeated strings removed; characters cut in half go too, and nulls stay null."""
    left = F.when(F.col("row")[text].isNotNull(), F.col("kept").cast("string"))
    found = remove_repeats(docs, text, window, whole_characters=True)
    return found.select(*(left.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
