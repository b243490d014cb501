"""Score texts with a log-bilinear language model trained by noise-contrastive estimation."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.runs import KEY, text_key
from gridlake.llm.shared import stored
from gridlake.llm.text import LOWER, byte_column, row_blocks, words

END = np.uint64(0xE0D0E0D0E0D0E0D1)
#: The most frequent words each stand for themselves; all others are members of classes.
VOCABULARY = 2048
#: Words seen so often join one of 2**BITS classes by what stands around them.
LEAST, BITS = 5, 8
#: Rarer words, and those outside ``HEAD``, join a class by their last two bytes.
ENDINGS = 509
LEARNED, RARE = VOCABULARY, VOCABULARY + (1 << BITS)
OUTPUTS = RARE + ENDINGS
#: What can stand before a word: any of these, or the start of the text.
CONTEXTS = OUTPUTS + 1
#: Words that each task holds at most, the most frequent ones.
HEAD = 1 << 20
SMOOTH = 0.1
SIZE = 24
NOISE = 16


class Tokens(NamedTuple):
    """Token hashes of several texts, each closed by an end token; class of each word's ending."""

    hash: np.ndarray
    ending: np.ndarray
    first: np.ndarray


def tokens(values: np.ndarray, offsets: np.ndarray) -> Tokens:
    seen = words(values, offsets, LOWER)
    texts = len(offsets) - 1
    first = seen.first + np.arange(texts + 1)
    hashes, ending = np.full(first[-1], END), np.zeros(first[-1], np.int64)
    real = np.ones(first[-1], bool)
    real[first[1:] - 1] = False
    hashes[real] = seen.hash
    last = LOWER[values[seen.end - 1]].astype(np.int64)
    ending[real] = (31 * last + LOWER[values[np.maximum(seen.end - 2, seen.start)]]) % ENDINGS
    return Tokens(hashes, ending, first)


def _blocks(column: pa.Array, size: int = 1 << 21) -> Iterator[Tokens]:
    values, offsets = byte_column(column)
    for low, high in row_blocks(offsets, size):
        yield tokens(values[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in _blocks(batch.column(0), 8 << 20):
            word, first, n = np.unique(found.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(found.ending[first].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])


class Head(NamedTuple):
    """The most frequent words by sorted hash: count, ending, and output; -1 where the ending decides."""

    word: np.ndarray
    count: np.ndarray
    ending: np.ndarray
    output: np.ndarray

    def find(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (0 if it isn't held here) and output."""
        if not len(self.word):
            return np.zeros(len(found.hash), np.int64), RARE + found.ending
        at = np.minimum(np.searchsorted(self.word, found.hash), len(self.word) - 1)
        held = self.word[at] == found.hash
        output = np.where(held, self.output[at], -1)
        return np.where(held, self.count[at], 0), np.where(output < 0, RARE + found.ending, output)


def _head(counts: DataFrame) -> tuple[Head, int]:
    """The most frequent words, at most ``HEAD``, and the least count among them."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    held, least = 0, 1 << 62
    for power, words_ in sorted(sizes, reverse=True):
        held += words_
        if held > HEAD:
            break
        least = 1 << power
    table = counts.where(F.col("n") >= least).toArrow()
    word, ending, count = table["word"].to_numpy().view(np.uint64), table["ending"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(word)
    word, ending, count = word[order], ending[order], count[order]
    output = np.full(len(word), -1, np.int64)
    top = np.argsort(-count, kind="stable")[:VOCABULARY]
    output[top] = np.arange(len(top))
    return Head(word, count, ending, output), least


def before(found: Tokens, output: np.ndarray) -> np.ndarray:
    """What stands before each token."""
    context = np.concatenate(([OUTPUTS], output[:-1]))
    context[found.first[:-1]] = OUTPUTS
    return context


def _surroundings(head, sides: np.ndarray):
    """For each word that can learn its class: occurrences, and sums of random numbers that stand for its neighbours."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _blocks(batch.column(0), 4 << 20):
                count, output = head.value.find(found)
                # The last token of a text is its end, so every word has a next one.
                own = np.flatnonzero((output >= VOCABULARY) & (count >= LEAST))
                left, right = before(found, output)[own], output[np.minimum(own + 1, len(output) - 1)]
                word, which, n = np.unique(found.hash[own], return_inverse=True, return_counts=True)
                # One direction at a time, so that a block takes little memory.
                sums = [pa.array(np.bincount(which, a[left] + b[right], len(word)).astype(np.int64)) for a, b in zip(*sides.transpose(0, 2, 1), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n), *sums], names=["word", "n", *(f"s{i}" for i in range(BITS))])

    return add


def _classed(corpus: DataFrame, head: Head, by_ending: np.ndarray) -> Head:
    """Put words with similar neighbours into one class.

    Each bit of a class says on which side of the average a word's neighbours
    lie, in a random direction.
    """
    sides = np.random.default_rng(3).choice(np.array([-8, 8]), (2, CONTEXTS, BITS))
    share = np.zeros(CONTEXTS)
    share[RARE:OUTPUTS] = by_ending
    own = head.output >= 0
    np.subtract.at(share, RARE + head.ending[own], head.count[own])
    share[head.output[own]] = head.count[own]
    mean = (share / max(1.0, share.sum())) @ sides.sum(0)
    sums = ", ".join(f"s{i} long" for i in range(BITS))
    rows = corpus.mapInArrow(_surroundings(corpus.sparkSession.sparkContext.broadcast(head), sides), f"word long, n long, {sums}")
    rows = rows.groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(f"s{i}").alias(f"s{i}") for i in range(BITS)))
    bits = [F.when(F.col(f"s{i}") > F.col("n") * float(mean[i]), 1 << i).otherwise(0) for i in range(BITS)]
    found = rows.select("word", sum(bits[1:], bits[0]).alias("class")).toArrow()
    output = head.output.copy()
    output[np.searchsorted(head.word, found["word"].to_numpy().view(np.uint64))] = LEARNED + found["class"].to_numpy()
    return head._replace(output=output)


def members(head: Head, words_by_ending: np.ndarray, tokens_by_ending: np.ndarray) -> np.ndarray:
    """Log10 of each output's smoothed word count, by which its members share its chance.

    A frequent word has its output to itself. Classes by ending also hold one word never seen.
    """
    size = np.zeros(OUTPUTS)
    size[RARE:] = tokens_by_ending + SMOOTH * (words_by_ending + 1)
    own = head.output >= 0
    weight = head.count[own] + SMOOTH
    np.subtract.at(size, RARE + head.ending[own], weight)
    np.add.at(size, head.output[own], weight)
    return np.log10(np.maximum(size, SMOOTH))


def _pair_counts(head):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * OUTPUTS, np.int32)
        for batch in batches:
            for found in _blocks(batch.column(0)):
                output = head.value.find(found)[1]
                pair, n = np.unique(before(found, output) * OUTPUTS + output, return_counts=True)
                total[pair] += n.astype(np.int32)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int32)), pa.array(total[pair].astype(np.int64))], names=["pair", "n"])

    return count


class Model(NamedTuple):
    """log p(word | context) = bias[word] + context . word - norm[context]."""

    context: np.ndarray
    word: np.ndarray
    bias: np.ndarray
    norm: np.ndarray


def train(pairs: np.ndarray, size: int = SIZE, noise: int = NOISE, rounds: int = 16, seed: int = 1) -> Model:
    """Fit context and word vectors to counts of (context, word).

    Noise-contrastive estimation tells each real pair from ``noise`` words
    drawn by frequency. The noise is taken in expectation over the whole
    vocabulary, as a matrix product, instead of drawing samples. The model
    starts from word frequencies; Adam does the steps. Words and classes that
    nothing belongs to have no chance; classes by ending always stand for unseen words.
    """
    rng = np.random.default_rng(seed)
    seen = pairs.sum(1)
    share = pairs.sum(0)
    share[(share > 0) | (np.arange(len(share)) >= RARE)] += SMOOTH
    share = (share / share.sum()).astype(np.float32)
    context = rng.normal(0, 0.1, (len(pairs), size)).astype(np.float32)
    word = rng.normal(0, 0.1, (pairs.shape[1], size)).astype(np.float32)
    bias = np.zeros(pairs.shape[1], np.float32)

    def adam(values: np.ndarray, rate: float):
        mean, square, times = np.zeros_like(values), np.zeros_like(values), np.zeros((len(values),) + (1,) * (values.ndim - 1), np.float32)

        def step(at, slope: np.ndarray) -> None:
            times[at] += 1
            mean[at] = 0.9 * mean[at] + 0.1 * slope
            square[at] = 0.98 * square[at] + 0.02 * slope * slope
            values[at] += rate * (mean[at] / (1 - 0.9 ** times[at])) / (np.sqrt(square[at] / (1 - 0.98 ** times[at])) + 1e-6)

        return step

    steps = adam(context, 0.1), adam(word, 0.03), adam(bias, 0.03)
    for _ in range(rounds if seen.any() else 0):
        order = rng.permutation(len(pairs))
        for low in range(0, len(order), 256):
            rows = order[low : low + 256]
            real, n, own = pairs[rows], seen[rows, None], context[rows]
            likely = 1 / (1 + np.exp(np.log(np.float32(noise)) - own @ word.T - bias))
            slope = real - (real + noise * n * share) * likely
            total = n.sum() + 1
            by_word, by_bias = slope.T @ own / total, slope.sum(0) / total
            steps[0](rows, slope @ word / (n + 1) - np.float32(1e-3) * own)
            steps[1](slice(None), by_word)
            steps[2](slice(None), by_bias)
    bias = np.where(share > 0, bias + np.log(np.maximum(share, 1e-30)), np.float32(-1e9)).astype(np.float32)
    norm = np.concatenate([np.log(np.exp(context[i : i + 256] @ word.T + bias).sum(1)) for i in range(0, len(context), 256)])
    return Model(context, word, bias, norm)


def chances(model: Model, share: np.ndarray, context: np.ndarray, output: np.ndarray) -> np.ndarray:
    """Log10 chance of each output after its context, less the log of what its members share."""
    out = np.empty(len(output))
    for low in range(0, len(output), 1 << 16):
        was, now = context[low : low + (1 << 16)], output[low : low + (1 << 16)]
        fit = np.einsum("ij,ij->i", model.context[was], model.word[now])
        out[low : low + (1 << 16)] = (model.bias[now] + fit - model.norm[was]) / np.log(10) - share[now]
    return out


def _scorer(shared):
    @F.arrow_udf("struct<n_tokens: long, n_known: long, base: double, score: double, tail: array<long>>")
    def score(texts: pa.Array) -> pa.Array:
        head, model, share, all_log = shared.value
        columns, tails = [[], [], [], []], []
        for found in _blocks(texts):
            count, output = head.find(found)
            held = count > 0
            # The counts of words that aren't held here are joined and added later.
            weight = np.where(held, np.log10(count + SMOOTH), 0.0)
            chance = weight + chances(model, share, before(found, output), output)
            for column, x in zip(columns, (np.ones(len(held), np.int64), held.astype(np.int64), weight - all_log, chance), strict=True):
                column.append(np.add.reduceat(x, found.first[:-1]))
            edges = np.concatenate(([0], np.cumsum(~held)))[found.first]
            tails.append(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(found.hash[~held].view(np.int64))))
        kinds = [np.int64, np.int64, np.float64, np.float64]
        arrays = [pa.array(np.concatenate(c) if c else np.empty(0, k)) for c, k in zip(columns, kinds, strict=True)]
        arrays.append(pa.concat_arrays(tails) if tails else pa.array([], pa.list_(pa.int64())))
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "n_known", "base", "score", "tail"])

    return score


class Scorer(NamedTuple):
    """A trained model: frequent words, output chances, members' shares, and all word counts in Spark."""

    head: Head
    model: Model
    share: np.ndarray
    counts: DataFrame
    least: int
    tokens: int
    distinct: int


def learn_model(texts: DataFrame) -> Scorer:
    """Count and train over a frame with one column of texts as bytes."""
    context = texts.sparkSession.sparkContext
    counts = stored(texts.mapInArrow(_word_counts, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    head, least = _head(counts)
    by_ending = np.zeros((2, ENDINGS))
    for ending, words_, n in counts.groupBy("ending").agg(F.count("*"), F.sum("n")).collect():
        by_ending[:, ending] = words_, n
    head = _classed(texts, head, by_ending[1])
    table = texts.mapInArrow(_pair_counts(context.broadcast(head)), "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CONTEXTS * OUTPUTS, np.float32)
    pairs[table["pair"].to_numpy()] = table["n"].to_numpy()
    del table
    return Scorer(head, train(pairs.reshape(CONTEXTS, OUTPUTS)), members(head, *by_ending), counts, least, int(by_ending[1].sum()), int(by_ending[0].sum()))


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned where ``learn`` holds.

    Tokens are lower-cased words and one end a text. The model predicts a
    frequent word, or a class of other words, from the word or class before it;
    the members of a class share its chance by their smoothed counts. The chances
    of all words, with one unseen word for each class by ending, add up to 1 after
    every context. Words join classes by their neighbours in the training texts, so
    what the model knows grows with these. Workers hold up to a million words; the
    counts of the rest, however many, are joined.

    Returns each input row as struct ``row``, with ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (by word
    frequency alone) and ``score``. Null and empty texts are one end token.
    Repeated rows get equal scores. Without training texts all words are unseen.
    """
    corpus = docs.where(learn).select(F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data"))
    head, model, share, counts, least, n_all, distinct = learn_model(corpus)
    all_log = float(np.log10(n_all + SMOOTH * (distinct + 1)))
    score = _scorer(docs.sparkSession.sparkContext.broadcast((head, model, share, all_log)))

    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    scored = stored(keyed.select(*text_key("_text"), score(F.col("_text").cast("binary")).alias("found")).select(*KEY, "found.*").dropDuplicates(KEY), "text-scores")
    tail = scored.select(*KEY, F.explode("tail").alias("word")).groupBy(*KEY, "word").agg(F.count("*").alias("times"))
    rare = tail.join(counts.where(F.col("n") < least), "word", "left").select(*KEY, "times", F.coalesce("n", F.lit(0)).alias("n"))
    rare = rare.groupBy(*KEY).agg(F.sum(F.col("times") * F.log10(F.col("n") + SMOOTH)).alias("weight"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("seen"))
    weight, seen = F.coalesce("weight", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    totals = scored.drop("tail").join(rare, KEY, "left").select(
        *KEY, "n_tokens", (F.col("n_known") + seen).alias("n_known"), (F.col("base") + weight).alias("base_score"), (F.col("score") + weight).alias("score")
    )
    return keyed.select("row", *text_key("_text")).join(totals, KEY).select("row", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score")
