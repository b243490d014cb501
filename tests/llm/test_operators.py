"""The corpus operators against brute-force versions, on small rows with odd ones among them."""

import hashlib
import itertools
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridlake.llm import decontamination, html, language, mixing, nearest, phrases, scoring, simhash, suffixes, warc

SYLLABLES = {"en": "th er on an re he in ed nd ha".split(), "de": "ch ei en sch ung ver zu ge st tz".split(), "fr": "eau oi ez que ou ais ette un é ç".split()}


def _words(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: shared passages, copies, a long text, null, empty and blank ones."""
    rng = random.Random(7)
    shared = [" ".join(_words(rng, "en", 70)) for _ in range(3)]
    rows = []
    for i in range(40):
        parts = _words(rng, rng.choice(list(SYLLABLES)), rng.randint(1, 160))
        parts.insert(rng.randint(0, len(parts)), rng.choice([*shared, "x", "é\tü\n"]))
        rows.append((i, " ".join(parts)))
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, rows[3][1]), (44, rows[3][1]), (45, "ab" * 400), (46, "one"), (47, " ".join(_words(rng, "de", 30_000)))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with names that the operators use themselves must do no harm.
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.select("*", *(F.lit("kept").alias(c) for c in ("row", "found", "text_hash", "n_bytes", "spans", "size", "id", "p"))).repartition(3)


def _rows(frame, *columns):
    return {r[0]: tuple(r[1:]) for r in frame.select("row.doc_id", *columns).collect()}


def test_repeated_strings_match_brute_force(docs, texts):
    got = _rows(suffixes.remove_repeats(docs), "n_removed", "n_spans", F.sha2("kept", 256), "row.spans")
    seen = Counter()
    for _, text in texts:
        data = (text or "").encode()
        seen.update(data[i : i + 200] for i in range(len(data) - 199))
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        left = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        runs = int((gone[1:] < gone[:-1]).sum())
        assert got[doc_id] == (int(gone.sum()), runs, hashlib.sha256(left).hexdigest(), "kept"), doc_id


def test_texts_without_repeats_stay_readable(docs, texts):
    left = {r.doc_id: r.text for r in suffixes.without_repeats(docs).collect()}
    assert left[40] is None and left[43] == "" and left[46] == "one" and len(left) == len(texts)


def test_repeated_passages_match_brute_force(docs, texts):
    got = _rows(phrases.remove_repeated_passages(docs), "n_words", "n_removed", "kept")
    first = {}
    parts = {i: (t or "").encode().split() for i, t in texts}
    for doc_id in sorted(parts):
        for k in range(len(parts[doc_id]) - 49):
            first.setdefault(tuple(parts[doc_id][k : k + 50]), doc_id)
    for doc_id, own in parts.items():
        gone = set()
        for k in range(len(own) - 49):
            if first[tuple(own[k : k + 50])] < doc_id:
                gone |= set(range(k, k + 50))
        left = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert got[doc_id] == (len(own), len(gone), left), doc_id


def test_fingerprint_groups_match_brute_force(docs, texts):
    def print_of(text):
        own = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[k : k + 3]), 42) for k in range(max(1, len(own) - 2))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: print_of(t) for i, t in texts}
    for distance in (1, 2):
        group = {i: i for i in prints}
        for _ in prints:
            for a, b in itertools.combinations(prints, 2):
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a] = group[b] = min(group[a], group[b])
        got = _rows(simhash.near_duplicates(docs, distance=distance), "fingerprint", "component_id")
        assert got == {i: (p - (1 << 64) if p >> 63 else p, group[i]) for i, p in prints.items()}
    kept = {r.doc_id for r in simhash.deduplicate(docs).collect()}
    assert 3 in kept and not kept & {43, 44, 41, 42}


def test_links_find_every_close_pair(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(5)]
    near = {b ^ (1 << i) ^ (1 << j) for b in base for i, j in [(1, 2), (2, 3), (5, 9), (60, 61)]} | set(base)
    pairs = simhash.links(spark.createDataFrame([(x,) for x in near], "p long"), 2)
    from gridlake.llm.components import components

    groups = components(pairs).groupBy("component").count().collect()
    assert sorted(r["count"] for r in groups) == [5] * 5


def test_contamination_matches_brute_force(spark, docs, texts):
    clean = lambda t: "".join(c.lower() if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in t or "").split()
    quote = " ".join((texts[0][1] or "").split()[:20])
    items = [(1, quote), (2, "one"), (3, None), (4, ""), (5, "nothing of this stands anywhere"), (2, "one"), (None, " ".join((texts[1][1] or "").split()[-15:]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (16 << 20, 60):
        got = _rows(decontamination.contamination(docs, benchmark, block_bytes=size), "n_words", "n_hit", "items", "contaminated")
        for doc_id, text in texts:
            own, hit, found = clean(text), set(), set()
            for item, wanted in items:
                parts = clean(wanted)
                width = min(13, len(parts))
                windows = {tuple(parts[k : k + width]) for k in range(len(parts) - width + 1)} if parts else set()
                for k in range(len(own) - width + 1) if parts else ():
                    if tuple(own[k : k + width]) in windows:
                        hit |= set(range(k, k + width))
                        found |= {str(item)} - {"None"}
            assert got[doc_id] == (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)), doc_id


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(_words(rng, lang, 25)), lang) for i in range(120) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(1000, None, "en"), (1001, "123 !?", "en"), (1002, "", None)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 2 == 0)
    got = {r[0]: (r[1], r[2]) for r in found.select("row.doc_id", "language", "score").collect()}
    held_out = [(lang, got[i][0]) for i, _, lang in rows[:120] if i % 2]
    assert sum(a == b for a, b in held_out) >= 0.95 * len(held_out)
    assert [got[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3 and all(0 <= s <= 1 for _, s in got.values())


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(1)
    for seats in (0, 1, 7, 100):
        weights = rng.integers(0, 50, 9).astype(float)
        naive = np.zeros(9, int)
        for _ in range(seats):
            naive[np.argmax(weights / (2 * naive + 1))] += 1
        assert mixing.apportion(weights, seats).tolist() == naive.tolist()


def test_a_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (20 + i % 50), [None, "a", "b", "c", "tiny"][i % 5 if i % 5 < 4 or i < 10 else 1]) for i in range(500)] + [(900, None, "a"), (901, "", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(frame, shard_words=3000).select("row.*", "size", "source_size", "target", "taken").toPandas()
    again = mixing.mix(frame.repartition(5), shard_words=3000).select("row.doc_id", "taken").toPandas()
    assert dict(zip(got.doc_id, got.taken, strict=True)) == dict(zip(again.doc_id, again.taken, strict=True))
    assert (got.taken <= 3 * got["size"]).all() and len(got) == len(rows)
    by_source = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (abs(by_source.taken - by_source.target) <= 16).all() and (by_source.source_size == by_source["size"]).all()
    assert by_source.target.sum() == pytest.approx(got["size"].sum())


def test_top_lists_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(300)]
    odd = [(400, None), (500, [1.0, None, 0.0, 0.0]), (600, [float("nan"), 0.0, 0.0, 0.0]), (700, [float("inf")] * 4), (None, [1.0] * 4), (800, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    got = nearest.top_k(frame, F.col("vec_id") % 100 == 0, k=5, tile=90, lane=2).collect()
    for query in (0, 100, 200):
        scores = sorted((-int(sum(np.floor(1024 * a) * np.floor(1024 * b) for a, b in zip(vectors[query][1], v, strict=True))), i) for i, v in vectors if i != query)
        assert sorted(tuple(r) for r in got if r.query_id == query) == [(query, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert {r.query_id for r in got} == {0, 100, 200}


def test_repeated_vectors_take_one_place(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(60)]
    # Id 70 has two vectors, which some queries can't tell apart.
    vectors += [(70, [3.0, 3.0, 3.0, 3.0]), (70, [3.0, 3.0, 3.0, -3.0])]
    vectors[0] = (0, [2.0, 1.0, 1.0, 0.0])
    once = nearest.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    want = []
    for query in (0, 20, 40):
        own = vectors[query][1]
        scores = sorted({(-int(1024 * 1024 * np.dot(own, v)), i) for i, v in vectors if i != query})
        want += [(query, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert sorted(tuple(r) for r in once.collect()) == want
    for rows in (vectors * 6, [v for v in vectors for _ in range(6)]):
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
        for batch in (10_000, 16):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            try:
                assert sorted(tuple(r) for r in nearest.top_k(frame, F.col("vec_id") % 20 == 0, k=5).collect()) == want
            finally:
                spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">Accept</div>%s
<form><input name=q><button>Go</button></form><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_the_frame_out(spark):
    article = '<article><h1>A &amp; B</h1><p><b>Bold  text<br>goes <i>o</i>n<p>Next&nbsp;one<div class="ad">Buy</div><section id="comments"><p>First!</p></section></article>'
    pages = [(1, "https://a.test/1", PAGE % article), (2, None, None), (3, "https://a.test/2", ""), (4, "x", "just text"), (5, "https://a.test/3", "<p>open <b")]
    pages += [(100 + i, f"https://b.test/{i}", PAGE % f"<div class=top>Same slogan</div><div class=body><p>Story {i}</p></div>") for i in range(12)]
    found = html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r[0]: r[1] for r in found.select("row.page_id", "text").collect()}
    assert got[1] == "A & B\nBold text goes on\nNext one"
    assert (got[2], got[3], got[4]) == ("", "", "just text") and got[5].startswith("open")
    # Without an article, the site's pages show what repeats.
    assert [got[100 + i] for i in range(12)] == [f"Story {i}" for i in range(12)]


def test_names_alone_never_drop_the_text(spark):
    story = "<h1>Title</h1><p>" + "A long story. " * 9 + '</p><div class="share">Share</div>'
    kept = "Title\n" + ("A long story. " * 9).strip()
    pages = [
        f'<article class="post category-social">{story}</article><div class="related">Others</div>',
        f'<div class="article-body no-sidebar">{story}</div>',
        f'<body class="no-sidebar"><nav>Home</nav>{story}</body>',
        f'<main><article class="post social">{story}</article><section id="comments"><article class="comment">First!</article></section></main>',
        '<div class="ad">Buy</div><article></article>',
    ]
    rows = [(i, f"https://{i}.test/", page) for i, page in enumerate(pages)]
    # On a larger site, a frame recurs; a section named after its subject doesn't.
    subjects = ["how-to-share-files", *(f"part-{chr(97 + i)}" for i in range(11))]
    rows += [(10 + i, f"https://a.test/{i}", f'<article>{story}<section id="{name}">On {name}</section></article>') for i, name in enumerate(subjects)]
    found = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r[0]: r[1] for r in found.select("row.page_id", "text").collect()}
    assert [got[i] for i in range(5)] == [kept] * 4 + [""]
    assert [got[10 + i] for i in range(12)] == [f"{kept}\nOn {name}" for name in subjects]


def test_archives_give_every_page_back(spark, scratch):
    long = "<p>é" * 400
    pages = [(i, f"https://a.test/{i}\r\nX: y", f"<p>{i} " + "word " * 300) for i in range(60)]
    pages += [(70, "u", long), (71, "u", long), (75, None, long), (80, "u", "short"), (81, "u", "short"), (90, None, None), (91, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(warc.plan_records(frame), f"{scratch}/archives", "2026-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(got) == len(pages)
    for page_id, _, text in pages:
        data, row = (text or "").encode(), got[page_id]
        refers_to = 75 if page_id in (70, 71) else None
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(data), hashlib.sha1(data).hexdigest(), refers_to)
        assert row.record_type == ("revisit" if refers_to else "response") and row.payload == (None if refers_to else data)


def test_archives_are_closed_at_their_size(spark, scratch):
    rng = random.Random(8)
    pages = [(i, "u", " ".join(_words(rng, "de", 400))) for i in range(200)] + [(200, "u", " ".join(_words(rng, "fr", 20_000)))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(warc.plan_records(frame), f"{scratch}/archives", "2026-01-01T00:00:00Z", archive_bytes=30_000)
    sizes = sorted(f.stat().st_size for f in Path(f"{scratch}/archives").glob("*.warc.zst"))
    assert len(sizes) > 5 and sizes[-2] < 40_000
    got = warc.read_archives(spark, f"{scratch}/archives").select("page_id", "payload").collect()
    assert {r.page_id: r.payload.decode() for r in got} == {i: text for i, _, text in pages} and len(got) == len(pages)


def test_scores_follow_counts_and_beat_them(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, " ".join(_words(rng, rng.choice(list(SYLLABLES)), 60)).title()) for i in range(300)] + [(300, None), (310, "")]
    monkeypatch.setattr(scoring, "HEAD", 50)  # so that most words go through the join
    found = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 != 0)
    got = {r[0]: r[1:] for r in found.select("row.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if i % 10 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert got[i][:3] == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i][3] == pytest.approx(base)
    held_out = [i for i in got if i % 10 == 0]
    assert sum(got[i][4] for i in held_out) > sum(got[i][3] for i in held_out)


@pytest.mark.parametrize("head", [1 << 20, 100])
def test_words_outside_the_most_frequent_learn_their_context(spark, monkeypatch, head):
    """Each of many equally frequent words follows one other word; frequency alone can't tell that."""
    monkeypatch.setattr(scoring, "HEAD", head)
    rng = random.Random(5)
    common = [f"c{i}" for i in range(2100)]
    rows = [(i, " ".join(common * 2)) for i in range(1, 21)]
    for i in range(100, 200):
        pairs = [rng.randrange(40) for _ in range(10)]
        rows.append((i, " ".join(f"c{k} rare{k}x" for k in pairs)))
    rows += [(5000, " ".join(f"c{k} rare{k}x" for k in range(40))), (5010, " ".join(f"c{k} rare{(k + 7) % 40}x" for k in range(40)))]
    found = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 5000)
    got = {r[0]: r[1] for r in found.where("row.doc_id >= 5000").select("row.doc_id", "score").collect()}
    assert got[5000] > got[5010] + 10


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article>One <svg/>two <svg-icon></svg-icon>three<svg><title>no</title></svg></article>", "One two\nthree"),
        ("<body><form action=x><div><p>A page inside a form.</p><p>All of it.</p></div></form></body>", "A page inside a form.\nAll of it."),
        ("<article><p>Text.</p><form>Your name</form></article>", "Text."),
        ("<article><p>A story that is long enough.</p></article><div class='comments'><article>Nice!</article></div>", "A story that is long enough."),
        ("<div class='has-sidebar'><article>Whole story</article></div>", "Whole story"),
    ],
)
def test_pages_lose_no_text_to_their_markup(page, text):
    assert "\n".join(html._chosen(page, frozenset())) == text


def test_unclosed_tags_take_linear_time():
    started = time.monotonic()
    list(html.blocks("<a " * 350_000))
    assert time.monotonic() - started < 10


@pytest.mark.parametrize("head", [1 << 20, 300])
def test_chances_of_all_words_add_up(spark, monkeypatch, head):
    """After any context, all words seen and one unseen word for each ending share a chance of one."""
    monkeypatch.setattr(scoring, "HEAD", head)
    monkeypatch.setattr(scoring, "VOCABULARY", 100)
    rng = random.Random(6)
    seen = [_words(rng, rng.choice(list(SYLLABLES)), 200) for _ in range(60)]
    texts = spark.createDataFrame([(" ".join(own).encode(),) for own in seen], "data binary")
    found = scoring.learn_model(texts)
    counts = Counter(w for own in seen for w in own)
    data = "\n".join(counts).encode()
    tokens = scoring.tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    held, output = found.head.find(tokens)
    weight = np.array([*counts.values(), len(seen)]) + 0.1
    assert (held[held > 0] == weight.round()[held > 0]).all()
    learned = (output >= scoring.LEARNED) & (output < scoring.RARE)
    assert len(set(output[learned].tolist())) > 5
    unseen = np.arange(scoring.RARE, scoring.OUTPUTS)
    for context in (scoring.OUTPUTS, 0, 7, int(output[learned][0]), scoring.RARE + 5):
        chance = lambda to: 10 ** scoring.chances(found.model, found.share, np.full(len(to), context), to)
        assert (chance(output) * weight).sum() + (chance(unseen) * 0.1).sum() == pytest.approx(1, abs=1e-4)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    everything = F.lit(True)
    for frame in (
        suffixes.remove_repeats(docs), phrases.remove_repeated_passages(docs), simhash.near_duplicates(docs), language.identify(docs, everything),
        decontamination.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")), mixing.mix(docs), scoring.score_texts(docs, everything),
        html.main_text(pages), nearest.top_k(vectors, everything),
    ):
        assert frame.count() == 0
