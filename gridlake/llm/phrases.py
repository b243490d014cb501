"""Remove passages that an earlier document already has, located by phrase automata."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.runs import KEY, by_anchor, distinct_contents, distinct_texts, find_runs, pieces, repeated_runs, text_key
from gridlake.llm.text import AS_WRITTEN, byte_column, merged, rolling, row_blocks, words

GRAM = 8
PIECES = 2000
PHRASES = 10_000
NO_ID = (1 << 63) - 1
RUN = "text_hash long, n_bytes int, owner long, copies int, at int, size int, start int, count int, left int, anchor long, content long"


def _word_runs(window: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            batch, copies = distinct_texts(whole)
            values, offsets = byte_column(batch.column(3))
            for low, high in row_blocks(offsets, 4 << 20):
                part, edges = values[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                seen = words(part, edges, AS_WRITTEN)
                found = find_runs(seen.hash, seen.first, window, GRAM)
                text = np.searchsorted(seen.first, found.start, "right") - 1
                at = seen.start[found.start]
                numbers = [at - edges[text], seen.end[found.start + found.count + window - 2] - at, found.start - seen.first[text], found.count, found.place - found.start]
                columns = [*(batch.column(i).take(pa.array(text + low)) for i in range(3)), *(pa.array(x.astype(np.int32)) for x in [copies[text + low], *numbers])]
                columns += [pa.array(found.anchor.view(np.int64)), pa.array(found.content.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in RUN.split(", ")])

    return runs


def earlier_windows(values: np.ndarray, offsets: np.ndarray, owner: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Windows of the texts that a text of a smaller owner has too, as (text, first word).

    Hashes single out the windows that recur. Those phrases are compiled into
    automata, at most ``PHRASES`` in each, and every text is streamed through
    them to find all places where a phrase stands.
    """
    seen = words(values, offsets, AS_WRITTEN)
    text = np.repeat(np.arange(len(owner)), np.diff(seen.first))
    h = rolling(seen.hash, window)
    at = np.flatnonzero(text[: len(h)] == text[window - 1 :]) if len(h) else np.empty(0, np.int64)
    if not len(at):
        return []
    at = at[np.argsort(h[at], kind="stable")]
    group = np.flatnonzero(np.concatenate(([True], h[at][1:] != h[at][:-1])))
    owners = owner[text[at]]
    least = np.minimum.reduceat(owners, group)
    recurs = np.flatnonzero(least < np.maximum.reduceat(owners, group))
    phrases, least = at[group[recurs]], least[recurs]
    # One character a word; words outside all phrases share a filler.
    inside = np.zeros(len(text) + 1, np.int64)
    np.add.at(inside, phrases, 1)
    np.add.at(inside, phrases + window, -1)
    known = np.unique(seen.hash[np.cumsum(inside[:-1]) > 0])
    letters = np.searchsorted(known, seen.hash)
    letters = np.where(known[np.minimum(letters, len(known) - 1)] == seen.hash, letters + 2, 1) if len(known) else np.ones(len(text), np.int64)
    line = np.where(letters < 0xD800, letters, letters + 0x800).astype(np.uint32).tobytes().decode("utf-32-le")
    edges, found = seen.first.tolist(), []
    for low in range(0, len(phrases), PHRASES):
        automaton = ahocorasick.Automaton()
        for start, first in zip(phrases[low : low + PHRASES].tolist(), least[low : low + PHRASES].tolist(), strict=True):
            automaton.add_word(line[start : start + window], first)
        automaton.make_automaton()
        for k, mine in enumerate(owner.tolist()):
            found += [(k, last + 1 - window - edges[k]) for last, first in automaton.iter(line, edges[k], edges[k + 1]) if first < mine]
    return found


def _compare(window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_anchor(batches, PIECES):
            table = table.combine_chunks()
            found = earlier_windows(*byte_column(table["piece"].chunk(0)), table["owner"].to_numpy(), window)
            spans: dict[int, list[tuple[int, int]]] = {}
            for k, first in found:
                spans.setdefault(k, []).append((first, first + 1))
            rows = [(k, a, b) for k, own in spans.items() for a, b in merged(own)]
            text, first, last = (np.array(x, np.int64) for x in (zip(*rows, strict=True) if rows else ([], [], [])))
            columns = [table["anchor"].to_numpy()[text], table["content"].to_numpy()[text], first.astype(np.int32), last.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor", "content", "first", "last"])

    return compare


def _cut(window: int):
    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def cut(texts: pa.Array, later: pa.Array, spans: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for text, copy, found in zip(texts, later.to_pylist(), spans, strict=True):
            parts = (text.as_py() or b"").split()
            gone = merged((s["start"], s["stop"]) for s in found.as_py() or ()) if not copy else [(0, len(parts))] * (len(parts) >= window)
            total.append(len(parts))
            for start, stop in reversed(gone):
                del parts[start:stop]
            removed.append(total[-1] - len(parts))
            kept.append(b" ".join(parts))
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])

    return cut


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Remove every word covered by ``window`` words that also start in a document with a smaller id.

    Words are split at white space and compared unchanged; windows are judged
    on the input. So of each passage the copy with the smallest id stays.

    Returns each input row as struct ``row``, with ``n_words``, ``n_removed``
    and ``kept`` (the other words, joined by one space). Null and empty texts
    have no words. A null id counts as larger than all others; rows that share
    an id never remove each other's words.
    """
    number = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    rows = docs.where(F.octet_length(F.col(text)) >= 2 * window - 1).select(*text_key(text), number.alias("owner"), F.col(text).cast("binary").alias("data"))
    repeated = repeated_runs(rows.mapInArrow(_word_runs(window), RUN))
    contents = distinct_contents(repeated)
    compared = pieces(contents, docs, text).repartition("anchor").sortWithinPartitions("anchor")
    partly = compared.mapInArrow(_compare(window), "anchor long, content long, first int, last int").withColumn("whole", F.lit(False))
    wholly = contents.select("anchor", "content", F.lit(0).alias("first"), F.col("place.count").alias("last"), F.lit(True).alias("whole"))
    firsts = contents.select("anchor", "content", F.col("owner").alias("first_owner"))
    # A text later than a content's first owner loses all of it; the first owner loses what others had before.
    spans = repeated.join(firsts, ["anchor", "content"]).join(wholly.unionByName(partly), ["anchor", "content"])
    spans = spans.where((F.col("owner") > F.col("first_owner")) == F.col("whole"))
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + window - 1).alias("stop"))
    owners = repeated.where("copies > 1").select(*KEY, "owner", F.lit(None).cast("struct<start: int, stop: int>").alias("span"))
    found = spans.select(*KEY, "owner", span.alias("span")).unionByName(owners).groupBy(*KEY).agg(F.min("owner").alias("owner"), F.collect_set("span").alias("spans"))
    joined = docs.select(F.struct("*").alias("row"), number.alias("id"), *text_key(text)).join(found, KEY, "left")
    later = F.coalesce(F.col("id") > F.col("owner"), F.lit(False))
    return joined.select("row", _cut(window)(F.col("row")[text].cast("binary"), later, "spans").alias("found")).select("row", "found.*")
