"""Incremental ingestion of newly arriving Bronze files with Structured Streaming.

The file source tracks which files it has consumed in the query's
checkpoint, so a stopped query resumes after its last committed batch and
no file is applied twice.  Each micro-batch is merged into the stored Silver
table by business key (``gridlake.plans.maintenance.merge_latest``); the
stored table keeps every row's recency (file path and history position),
so the merge gives the same table whatever the batch sizes and arrival
order, and replaying a batch after a failure changes nothing.

Revisions of old hours are applied as they come: nothing is dropped for
lateness, because the merge keeps state in the stored table rather than in
a watermark-bounded state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.time import parse_utc, utc_date
from gridlake.operators.lookup import ZoneNames
from gridlake.plans import gold, maintenance, silver
from gridlake.schemas import FLOW_KEY, MIX_KEY, SIGNAL_FLOWS, SIGNAL_MIX, SILVER_FLOWS, SILVER_MIX
from gridlake.session import path_exists
from gridlake.sources import sinks
from gridlake.sources.bronze import DOCUMENT_BY_SIGNAL, relative_path, roots, signal_folder

_SPEC = {
    SIGNAL_MIX: (silver.mix_hour_records, MIX_KEY, SILVER_MIX),
    SIGNAL_FLOWS: (silver.flow_hour_entries, FLOW_KEY, SILVER_FLOWS),
}


def bronze_stream(spark: SparkSession, data_root: str, signal: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """New Bronze documents of one signal as a stream, with their relative paths."""
    schema = DOCUMENT_BY_SIGNAL[signal]
    read_schema = T.StructType([T.StructField("file_path", T.StringType())] + schema.fields)
    raw = (
        spark.readStream.schema(read_schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("mode", "FAILFAST")
        .json(signal_folder(data_root, signal))
    )
    path = F.coalesce(F.col("file_path"), relative_path(F.col("_metadata.file_path")))
    return raw.select(path.alias("file_path"), *schema.fieldNames())


def silver_merger(signal: str, table_path: str, after: Callable[[DataFrame], None] | None = None):
    """A ``foreachBatch`` function merging a batch of documents into Silver."""
    records_of, key, schema = _SPEC[signal]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = maintenance.latest_with_recency(records_of(silver.documents_only(batch)), key)
        maintenance.merge_latest(spark, table_path, latest, key, silver.RECENCY, schema)
        if after is not None:
            after(batch)

    return merge


def start_silver_stream(
    spark: SparkSession,
    data_root: str,
    signal: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
    after: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start merging newly arriving files of ``signal`` into the Silver table at ``table_path``.

    With ``available_now`` the query consumes every file present at start,
    in batches of at most ``max_files_per_trigger`` files, and stops.

    A compaction moves documents, but only files that landed are streamed, from
    the root where they did.  Each root has a checkpoint of its own, and one that
    was replaced is read to its end before the next is started.
    """
    *replaced, current = roots(spark, data_root)

    def start(root: str, number: int, now: bool) -> StreamingQuery:
        writer = (
            bronze_stream(spark, root, signal, max_files_per_trigger)
            .writeStream.foreachBatch(silver_merger(signal, table_path, after))
            .option("checkpointLocation", f"{checkpoint}/{number}" if number else checkpoint)
        )
        return (writer.trigger(availableNow=True) if now else writer.trigger(processingTime="1 minute")).start()

    for number, root in enumerate(replaced):
        if path_exists(spark, signal_folder(root, signal)):
            start(root, number, True).awaitTermination()
    _mkdirs(spark, signal_folder(current, signal))
    return start(current, len(replaced), available_now)


def _mkdirs(spark: SparkSession, path: str) -> None:
    """A stream needs its folder to be there, even before the first landing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def stored_silver(spark: SparkSession, table_path: str, signal: str) -> DataFrame:
    return maintenance.read_merged(spark, table_path, _SPEC[signal][2])


def daily_imports_refresher(spark: SparkSession, silver_path: str, gold_path: str, names: ZoneNames):
    """After a flow batch is merged, recompute the Gold import dates it touched.

    Whole date partitions are recomputed from the stored Silver flows and
    overwritten, so groups that a revision made disappear are retracted.
    """

    def refresh(batch: DataFrame) -> None:
        docs = silver.documents_only(batch)
        hours = docs.select(F.explode("history").alias("h"))
        date = utc_date(parse_utc(F.col("h.datetime")))
        days = hours.select(F.year(date).alias("year"), F.month(date).alias("month"), F.day(date).alias("day"))
        flows = stored_silver(spark, silver_path, SIGNAL_FLOWS).where(F.col("direction") == "import")
        touched = maintenance.on_days(flows, days)
        table = gold.daily_flows(touched, names, "import")
        if not table.isEmpty():
            sinks.write_partitioned(table, gold_path, ["date"])

    return refresh
