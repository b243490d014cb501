"""Near-duplicate documents by SimHash fingerprints of a small bit distance."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.components import components
from gridlake.llm.runs import KEY, text_key
from gridlake.llm.shared import stored
from gridlake.llm.text import LOWER, byte_column


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's lower-cased word shingles, repeats included.

    A bit is 1 if it is set in over half of the shingles' hashes. A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    edges = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a : b - 1], 42) for a, b in zip(edges, edges[width:], strict=False)), np.uint64, len(words) - width + 1
    )
    set_bits = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low : low + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values, offsets = byte_column(texts)
        return pa.array(
            np.array([fingerprint(LOWER[values[a:b]].tobytes(), shingle) for a, b in zip(offsets, offsets[1:], strict=False)], np.uint64).view(np.int64)
        )

    return of


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints ``p`` within ``distance`` bits of each other.

    Every fingerprint emits each variant within half the distance (rounded
    up), so two that are close enough meet at some variant. Groups are small
    whatever the data: a variant has only so many neighbours. With an even
    distance any two of a group are close enough, so linking all to its least
    fingerprint will do; with an odd one, each is paired with all others. Every
    pair is checked against the distance.
    """
    radius = (distance + 1) // 2
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips))
    # The flipped bits take less room than the fingerprint, which follows from them after the shuffle.
    met = prints.select("p", F.explode(masks).alias("flip")).select(F.col("p").bitwiseXOR(F.col("flip")).alias("variant"), "flip").repartition("variant")
    variants = met.select("variant", F.col("variant").bitwiseXOR(F.col("flip")).alias("p"))
    if distance % 2:
        groups = variants.groupBy("variant").agg(F.sort_array(F.collect_set("p")).alias("ps")).where(F.size("ps") > 1)
        pairs = groups.select(F.explode("ps").alias("a"), "ps").select("a", F.explode("ps").alias("b")).where("a < b")
    else:
        pairs = variants.select(F.min("p").over(Window.partitionBy("variant")).alias("a"), F.col("p").alias("b")).where("a < b")
    return pairs.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def _labelled(docs: DataFrame, doc_id: str, text: str, shingle: int, distance: int) -> DataFrame:
    """Each distinct text by its key, with its fingerprint ``p``, its smallest id ``first`` and its ``component``."""
    # Fingerprints are narrow and costly to make: make them once, and find them again by text.
    prints = docs.select(*text_key(text), F.col(doc_id).alias("id"), _fingerprints(shingle)(F.col(text).cast("binary")).alias("p"))
    prints = stored(prints.groupBy(*KEY, "p").agg(F.min("id").alias("first")), "fingerprints")
    # Each fingerprint grows to many variants, so even a few megabytes of them go to all cores.
    nodes = prints.select("p").distinct().repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("p"))
    groups = components(links(nodes, distance))
    member = prints.join(groups.withColumnRenamed("node", "p"), "p", "left")
    return member.select(*(F.coalesce(k, F.lit(-1)).alias(k) for k in KEY), "p", "first", F.coalesce("component", "p").alias("component"))


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """Each row as struct ``row`` with the key of its text; null texts have one too."""
    return docs.select(F.struct("*").alias("row"), *(F.coalesce(c, F.lit(-1)).alias(k) for c, k in zip(text_key(text), KEY, strict=True)))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by ``distance`` bits or fewer.

    Returns each input row as struct ``row``, with its ``fingerprint`` (long),
    ``component`` (the least fingerprint of its group, as a signed long) and
    ``component_id`` (the group's smallest id). Null and empty texts have
    fingerprint 0 and are linked like any other. Null ids are never the
    smallest; a group of null ids only has a null ``component_id``. Repeated
    rows stay and share a group.
    """
    member = _labelled(docs, doc_id, text, shingle, distance)
    ids = member.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = member.join(ids, "component").select(*KEY, F.col("p").alias("fingerprint"), "component", "component_id")
    return _keyed(docs, text).join(labels, KEY).select("row", "fingerprint", "component", "component_id")


def deduplicate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Of several rows with that id, or of a group without ids, any one stays.
    The text to keep is chosen among keys, so whole rows are shuffled only once.
    """
    member = _labelled(docs, doc_id, text, shingle, distance)
    # Null ids come last; of equal ids the text with the least key stays.
    best = F.min(F.struct(F.col("first").isNull().alias("nameless"), "first", *KEY)).alias("best")
    key = [*KEY, "nameless", "id"]

    def named(frame: DataFrame, number: Column) -> DataFrame:
        return frame.withColumns({"nameless": number.isNull(), "id": F.coalesce(number.cast("string"), F.lit(""))})

    chosen = named(member.groupBy("component").agg(best).select("best.*"), F.col("first")).select(*key)
    # Joined and told apart by the same columns, so rows stay where the join brought them.
    return named(_keyed(docs, text), F.col("row")[doc_id]).join(chosen, key).dropDuplicates(key).select("row.*")
