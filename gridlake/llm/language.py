"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.text import SPACE, byte_column, row_blocks

BUCKETS = 1 << 16
SIZES = (1, 2, 3)


@cache
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or a space if it is no letter."""
    out = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for point in range(sys.maxunicode + 1):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            out[point] = ord(lower) if len(lower) == 1 else point
    return out


def ngrams(values: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, list[np.ndarray], list[np.ndarray], np.ndarray]]:
    """For blocks of texts: row range, n-gram buckets, each one's text, and whether each text has a letter.

    Anything but a letter counts as a space; n-grams of spaces only are left out.
    """
    for low, high in row_blocks(offsets, 1 << 18):
        part = values[offsets[low] : offsets[high]]
        texts = [part[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[low:high] - offsets[low], offsets[low + 1 : high + 1] - offsets[low], strict=True)]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        letters = _letters()[points]
        owner = np.repeat(np.arange(high - low, dtype=np.int32), [len(t) for t in texts])
        visible = letters != SPACE
        has_letter = np.bincount(owner[visible], minlength=high - low) > 0
        buckets, owners = [], []
        for size in SIZES:
            n = max(0, len(letters) - size + 1)
            code, real = np.zeros(n, np.uint64), np.zeros(n, bool)
            for i in range(size):
                code = (code << np.uint64(21)) | letters[i : i + n]
                real |= visible[i : i + n]
            real &= owner[:n] == owner[size - 1 : size - 1 + n]
            code = (code[real] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((code >> np.uint64(48)).astype(np.uint16))
            owners.append(owner[:n][real])
        yield low, high, buckets, owners, has_letter


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: n-gram counts by bucket, and the number of texts in bucket -1."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column(1).dictionary_encode()
        languages, index = names.dictionary.to_pylist(), names.indices.to_numpy(zero_copy_only=False)
        values, offsets = byte_column(batch.column(0))
        for name in languages:
            totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
        for low, high, buckets, owners, _ in ngrams(values, offsets):
            for k in np.unique(index[low:high]).tolist():
                mine = index[low:high] == k
                totals[languages[k]][-1] += int(mine.sum())
                for b, o in zip(buckets, owners, strict=True):
                    totals[languages[k]][:-1] += np.bincount(b[mine[o]], minlength=BUCKETS)
    for name, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(np.where(at == BUCKETS, -1, at)), pa.array(total[at])], names=["lang", "bucket", "n"])


def train(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.1) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Learn from every document with a text and a language.

    Returns the languages, their log priors and the log-probability matrix
    (languages x buckets). Counts are summed by Spark; what reaches the
    driver has at most 65,537 numbers a language, whatever the data.
    """
    rows = docs.select(F.col(text).cast("binary").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counted = rows.mapInArrow(_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(counted["lang"]))
    index = {name: i for i, name in enumerate(languages)}
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[np.array(counted["bucket"], np.int64), [index[name] for name in counted["lang"]]] = counted["n"]
    priors, counts = counts[-1], counts[:-1] + smoothing
    return languages, np.log(priors / max(1.0, priors.sum())), np.ascontiguousarray(np.log(counts / counts.sum(0)).T)


def _predictor(model):
    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, priors, matrix = model.value
        values, offsets = byte_column(texts)
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        for low, high, buckets, owners, has_letter in ngrams(values, offsets):
            if not languages:
                continue
            total = np.tile(priors, (high - low, 1))
            for b, o in zip(buckets, owners, strict=True):
                if len(o):
                    # N-grams stand in the order of their texts: one sum for each run of them.
                    start = np.flatnonzero(np.concatenate(([True], o[1:] != o[:-1])))
                    for k, weights in enumerate(matrix):
                        total[o[start], k] += np.add.reduceat(weights[b], start)
            best = total.argmax(1)
            share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            names[low:high] = np.where(has_letter, np.array(languages, object)[best], "und")
            scores[low:high] = np.where(has_letter, share, 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["language", "score"])

    return predict


def identify(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang") -> DataFrame:
    """Predict the language of every document, learning from labelled ones where ``learn`` holds.

    Returns each input row as struct ``row``, with ``language`` and ``score``
    (the model's posterior probability). Null texts and texts without a letter
    are ``und`` with score 0, and so is everything if there is nothing to learn
    from. Repeated rows get the same answer.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs.where(learn), text, lang))
    frame = docs.select(F.struct("*").alias("row"), _predictor(model)(F.col(text).cast("binary")).alias("found"))
    return frame.select("row", "found.*")


def keep_identified(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang", least_score: float = 0.5) -> DataFrame:
    """Drop documents in no language that the model knows; a missing language label is filled in.

    That is text without a letter, and text whose best language has a posterior
    probability below ``least_score``.
    """
    found = identify(docs, learn, text, lang).where((F.col("language") != "und") & (F.col("score") >= least_score))
    columns = [F.coalesce(F.col("row")[c], "language").alias(c) if c == lang else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(*columns)
