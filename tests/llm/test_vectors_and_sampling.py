"""Clustering, tree search and importance resampling against brute-force versions, odd rows among the rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.llm import clustering, importance, treesearch


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: clustered ones, many copies, a huge one, and ones that can't be used."""
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1, (6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.4, 64)).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 3), (2003, [None] + [0.5] * 63), (2004, [math.inf] + [0.5] * 63), (2005, [math.nan] * 64), (2006, [0.0] * 64), (2020, [2.0, 0.0, 1.0])]
    return rows


@pytest.fixture(scope="module")
def frame(spark, vectors):
    made = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    return made.select("*", *(F.lit("kept").alias(c) for c in ("row", "cluster", "id", "v", "leaf", "tile", "found"))).repartition(5)


def _usable(vector, size=64):
    return vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector)


def _lloyd(rows, k, rounds):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if _usable(v)}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    for last in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for i, v in whole.items()}
        if last < rounds:
            for n in range(len(centroids)):
                mine = [whole[i] for i, (_, at) in found.items() if at == n]
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine, strict=True)] if mine else centroids[n]
    inertia = Counter()
    for distance, n in found.values():
        inertia[n] += distance
    return {i: (n, distance, inertia[n], sum(inertia.values()), centroids[n]) for i, (distance, n) in found.items()}


@pytest.mark.parametrize("k, rounds", [(8, 4), (1, 1)])
def test_clusters_match_brute_force(frame, vectors, k, rounds):
    got = clustering.clusters(frame, k=k, rounds=rounds).select("row.vec_id", "row.cluster", "cluster", "distance", "cluster_inertia", "inertia", "centroid").collect()
    expected = _lloyd(vectors, k, rounds)
    assert {r[0]: tuple(r[2:]) for r in got} == expected and len(got) == len(expected)
    assert {r[1] for r in got} == {"kept"}


def test_clusters_of_few_huge_and_no_vectors(spark):
    rows = [(1, [3e38] * 64), (2, [-3e38] * 64), (None, [0.25] * 64), (1, [3e38] * 64)]
    got = clustering.clusters(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), rounds=2).collect()
    assert len(got) == 4 and all(r["distance"] == 0 for r in got)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert clustering.clusters(empty).count() == 0
    assert treesearch.search(empty, F.col("vec_id") % 20 == 0).count() == 0


def test_tree_search_finds_neighbours_with_exact_scores(frame, vectors):
    got = treesearch.search(frame, F.col("vec_id") % 20 == 0, k=20).collect()
    rows = {i: v for i, v in vectors if v and _usable(v, len(v)) and any(v)}
    found, wanted = {}, {}
    for query, rank, vec_id, score in got:
        assert math.isclose(score, sum(a * b for a, b in zip(rows[query], rows[vec_id], strict=True)), abs_tol=1e-9)
        found.setdefault(query, {})[rank] = (-score, vec_id)
    hits = 0
    for query in (i for i in rows if i % 20 == 0):
        near = sorted((-round(sum(a * b for a, b in zip(rows[query], v, strict=True)), 9), i) for i, v in rows.items() if i != query and len(v) == len(rows[query]))[:20]
        wanted[query] = {i for _, i in near}
        own = found[query]
        assert sorted(own) == list(range(1, len(near) + 1)) and [own[r] for r in sorted(own)] == sorted(own.values())
        hits += len(wanted[query] & {i for _, i in own.values()})
    assert found.keys() == wanted.keys() and 2020 in found
    assert hits >= 0.9 * sum(map(len, wanted.values()))


def test_tree_search_visits_more_leaves_for_more_recall(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(0, 1, (3000, 16))
    tree = treesearch.grow(data, leaf=50)
    assert (tree.place(data) >= 0).all() and tree.leaf.max() > 20
    order = tree.visits(data[:5], int(tree.leaf.max()) + 1)
    assert all(sorted(row) == list(range(tree.leaf.max() + 1)) for row in order.tolist())
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    placed = frame.select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"), treesearch._placer(spark.sparkContext.broadcast(tree), 16)("embedding").alias("leaf"))
    some = np.arange(60), data[:60]
    visits = [treesearch.calibrated(tree, placed, some, 16, 10, recall) for recall in (0.5, 0.9, 1.0)]
    assert visits[0] < visits[1] <= visits[2]


def test_leaves_are_dealt_over_tiles():
    spots = treesearch.tiles({-3: 2, 0: 10, 1: 95, 2: 250, 3: 5}, size=100)
    assert [tuple(spots[leaf]) for leaf in (-3, 0, 1, 2, 3)] == [(0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 3, 0), (6, 1, 0)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: common and rare words, copies, odd bytes, a very long word and a long text."""
    rng = random.Random(3)
    common = ["the", "Grid", "é", "of", "a1"]
    rows = [(i, " ".join(rng.choice(common) if rng.random() < 0.7 else f"w{rng.randint(0, 400)}" for _ in range(rng.randint(0, 90)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "--- \n"), (203, rows[5][1]), (204, "x" * 5000 + "!Y"), (205, "The,the;THE\tÉ\x00of" * 7), (206, " ".join(rng.choices(common, k=30_000)))]
    return rows


def _features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [zlib.crc32(" ".join(found[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def test_importance_resampling_matches_brute_force(spark, texts):
    target = [("the grid of wind and sun",), (None,), ("w1 w2 of the grid",)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").select("*", *(F.lit(1).alias(c) for c in ("id", "score", "rank", "part"))).repartition(4)
    got = {r[0]: tuple(r[1:]) for r in importance.resample(docs, spark.createDataFrame(target, "text string"), percent=20).select("doc_id", "n_features", "weight", "score", "rank").collect()}
    features = {i: _features(text) for i, text in texts}
    source, wanted = Counter(b for _, f in features.values() for b in f), Counter(b for (text,) in target for b in _features(text)[1])
    all_source, all_wanted = source.total() + 10_000, wanted.total() + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in range(10_000)]
    rows = {}
    for i, (n, found) in features.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    able = sorted((-row[3], i) for i, row in rows.items() if row[0] >= 20)
    rank = {i: place for place, (_, i) in enumerate(able[: len(able) * 20 // 100], 1)}
    assert got == {i: (row[1], row[2], row[3], rank.get(i)) for i, row in rows.items()}


def test_importance_resampling_of_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a b " * 20)] * 3 + [(None, "a b " * 20)], "doc_id long, text string")
    assert importance.resample(empty, empty).count() == 0
    got = importance.resample(docs, empty, percent=50).orderBy("rank").collect()
    assert len(got) == 4 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert len({r["weight"] for r in got}) == 1
