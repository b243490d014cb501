"""The corpus pipeline from end to end on made-up documents, odd ones among them."""

import random

import corpus_pipeline
from gridlake.llm import simhash

SYLLABLES = {"en": "th er on an re he in ed nd ha".split(), "de": "ch ei en sch ung ver zu ge st tz".split()}


def _text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_all_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    rng = random.Random(9)
    rows = [(i, _text(rng, lang, 80), lang, source) for i, (lang, source) in enumerate([("en", "web"), ("de", "books"), ("en", None)] * 20)]
    item = _text(rng, "en", 40)
    shared = _text(rng, "en", 60)
    rows += [(100, None, "en", "web"), (101, "", None, "web"), (102, "12 34 !", "de", "web"), (103, rows[5][1], "en", "web"), (104, rows[5][1], "en", "web")]
    rows += [(105, f"{item} {_text(rng, 'en', 20)}", "en", "web"), (106, f"{_text(rng, 'en', 90)} {shared}", "en", "web"), (107, f"{shared} {_text(rng, 'en', 90)}", None, "books")]
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b1", item), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    stages = dict(corpus_pipeline.STAGES)
    kept = {r.doc_id: r for r in stages["language"](spark, docs, scratch).collect()}
    assert not kept.keys() & {100, 101, 102} and set(range(60)) <= kept.keys() and kept[107].lang == "en"
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) <= kept.keys() - {105} and len(found.keys() & {5, 103, 104}) <= 1
    assert all(r.taken > 0 and r.n_chars == len(r.text) for r in found.values())
    assert not any(shared in r.text for r in found.values())


def test_empty_tables_pass_all_stages(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_texts_reach_python_a_few_megabytes_at_a_time(spark):
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(size, None)
    spark.conf.unset(size)
    try:
        docs = spark.range(0, 20_000, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 200) AS text", "'en' AS lang")
        corpus_pipeline.identify_language(spark, docs, "")
        rows = docs.mapInArrow(lambda batches: (b.select(["doc_id"]).slice(0, 1) for b in batches), "doc_id long").count()
        assert rows > 4
        spark.conf.set(size, "1m")
        corpus_pipeline.identify_language(spark, docs, "")
        assert spark.conf.get(size) == "1m"
    finally:
        spark.conf.unset(size) if before is None else spark.conf.set(size, before)


def test_one_row_of_each_group_stays_even_without_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "A b c d"), (None, "a b c d"), (None, "x y z"), (None, "x y z"), (3, None), (4, "")]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        found = simhash.deduplicate(spark.createDataFrame(rows, "doc_id int, text string"))
        assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == [(1, "a b c d"), (3, None), (None, "x y z")]
        # Whole rows are shuffled once: what drops repeated rows takes them where the join brought them.
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
        assert "SortMergeJoin" in plan and "Exchange" not in plan.split("SortMergeJoin")[0]
    finally:
        spark.conf.set(threshold, before)
