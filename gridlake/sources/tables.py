"""Stored input tables: Parquet datasets named after their contents.

A data folder holds ``mix_docs`` and ``flow_docs`` (one row per stored
Bronze document, with its ``file_path``), ``api_responses`` (the log of
fetched responses), ``zone_payloads`` (zone-metadata fetches) and
``emission_factors`` (one row per generation source), each as
``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.schemas import FLOW_DOCUMENT_ROW, MIX_DOCUMENT_ROW
from gridlake.sources.scans import in_small_tasks

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("signal", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

ZONE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

EMISSION_FACTORS = T.StructType([T.StructField("source", T.StringType()), T.StructField("gco2eq_per_kwh", T.DoubleType())])

DECLARED = {
    "mix_docs": MIX_DOCUMENT_ROW,
    "flow_docs": FLOW_DOCUMENT_ROW,
    "api_responses": API_RESPONSES,
    "zone_payloads": ZONE_PAYLOADS,
    "emission_factors": EMISSION_FACTORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (nested fields pruned by Spark)."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(data_dir, name))


def spread_documents(docs: DataFrame) -> DataFrame:
    """Spread documents over all cores when the scan yields fewer tasks than cores.

    A document table stored as a handful of big row groups scans in as
    many tasks, and all JSON flattening (one document fans out into dozens
    of hours and hundreds of flow entries) would then run on them alone.
    A table of many files already has enough splits and is left as it is.
    Spread documents are hashed on their unique path, which is
    deterministic if a task has to be recomputed.
    """
    spark = docs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() >= cores:
        return docs
    return docs.repartition(cores, F.xxhash64("file_path"))


def _documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread_documents(in_small_tasks(read_table(spark, data_dir, name), [table_path(data_dir, name)]))


def mix_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(spark, data_dir, "mix_docs")


def flow_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(spark, data_dir, "flow_docs")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def zone_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_payloads")


def emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emission_factors")
