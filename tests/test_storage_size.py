"""Stored documents stay small, and scans of large tables keep their tasks small."""

import os
import time
from pyspark.sql import types as T
from gridlake.schemas import SIGNAL_FLOWS
from gridlake.sources import bronze, scans

DAYS = ["year", "month", "day"]


def _size(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)


def test_packed_documents_take_a_fraction_of_their_text(spark, scratch):
    # Made-up documents; those of a zone repeat most of each other, as successive deliveries do.
    text = '{"file_path":"bronze/electricity_flows/year=2026/month=03/day=02/%05d.json","zone":"Z%d","history":[' + ",".join(['{"import":{"TS":%d.5}}'] * 24) + "]}"
    rows = [(text % (i, i % 7, *(i % 7 * 100 + h for h in range(24))), "2026", "03", "02", f"Z{i % 7}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "value string, year string, month string, day string, zone string")
    assert bronze.write_lines(docs, bronze.signal_folder(scratch, SIGNAL_FLOWS), DAYS, ["zone"]) == 3000
    bronze.compact(spark, scratch, f"{scratch}/target", SIGNAL_FLOWS)
    bronze.compact(spark, scratch, f"{scratch}/target", SIGNAL_FLOWS)
    for folder in (bronze.signal_folder(scratch, SIGNAL_FLOWS), bronze.packed_folder(f"{scratch}/target", SIGNAL_FLOWS)):
        assert _size(folder) * 10 < sum(len(r[0]) for r in rows)
    stored = bronze.read_bronze(spark, f"{scratch}/target", SIGNAL_FLOWS)
    assert stored.count() == stored.select("file_path").distinct().count() == 3000


def test_large_tables_are_scanned_in_small_tasks(spark, scratch):
    folder = f"{scratch}/numbers.parquet"
    files = 20 * spark.sparkContext.defaultParallelism
    spark.range(0, 400_000, 1, files).write.parquet(folder)
    table = spark.read.parquet(folder)
    small = scans.in_small_tasks(table, [folder], task_bytes=_size(folder) // files)
    # Each file is read once, and fewer share a task.
    assert 2 * table.rdd.getNumPartitions() < small.rdd.getNumPartitions() <= files
    assert sorted(r.id for r in small.collect()) == list(range(400_000))
    assert scans.in_small_tasks(table, [folder]) is table


def test_documents_stored_by_day_are_written_without_a_shuffle(spark, scratch):
    # Made-up documents, one day a task.
    docs = spark.range(0, 400, 1, 4).selectExpr(
        """concat('{"file_path":"bronze/electricity_flows/year=2026/month=03/day=0', id div 100 + 1, '/', id, '.json","zone":"Z', id % 7, '"}') AS value""",
        "'2026' AS year", "'03' AS month", "concat('0', id div 100 + 1) AS day", "concat('Z', id % 7) AS zone",
    )
    spark.sparkContext.setJobGroup("stored-by-day", "write documents where they are read")
    try:
        assert bronze.write_lines(docs, bronze.signal_folder(scratch, SIGNAL_FLOWS), DAYS, ["zone"], rebalance=False) == 400
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    tracker = spark.sparkContext.statusTracker()
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("stored-by-day")] == [1]
    stored = bronze.read_bronze(spark, scratch, SIGNAL_FLOWS)
    assert stored.count() == stored.select("file_path").distinct().count() == 400


def _shuffled(spark):
    folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}


def test_large_stores_are_compacted_some_days_at_a_time(spark, scratch):
    # Made-up documents of twelve days.
    docs = spark.range(0, 600, 1, 4).selectExpr(
        """concat('{"file_path":"bronze/electricity_flows/year=2026/month=03/day=', lpad(id % 12 + 1, 2, '0'), '/', id, '.json","zone":"Z', id % 7, '"}') AS value""",
        "'2026' AS year", "'03' AS month", "lpad(id % 12 + 1, 2, '0') AS day", "concat('Z', id % 7) AS zone",
    )
    target = f"{scratch}/target"
    for copy in (docs.where("id < 400"), docs.where("id >= 400")):
        bronze.write_lines(copy, bronze.signal_folder(scratch, SIGNAL_FLOWS), DAYS, ["zone"])
        spark.sparkContext.setJobGroup(f"compaction {scratch}", "compact in parts")
        try:
            bronze.compact(spark, scratch, target, SIGNAL_FLOWS, part_bytes=_size(scratch) // 5)
        finally:
            spark.sparkContext._jsc.clearJobGroup()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"compaction {scratch}")) >= 5
        stored = bronze.read_bronze(spark, target, SIGNAL_FLOWS)
        assert stored.count() == stored.select("file_path").distinct().count() == bronze.read_bronze(spark, scratch, SIGNAL_FLOWS).count()
