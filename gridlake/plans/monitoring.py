"""Operational monitoring of the feed: how fresh each zone is and how late hours arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.time import MICROS_PER_HOUR, utc_date
from gridlake.plans.silver import MIX_HOUR_RECORDS_SQL, SILVER_FLOWS_SQL, SILVER_MIX_SQL
from gridlake.session import checkpoint_root


def _hours_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def data_freshness(mix: DataFrame, flows: DataFrame) -> DataFrame:
    """Per zone: its latest final hour of mix and of flows, its latest ingestion,
    and how many hours that ingestion lags the newest ingestion of any zone.

    Both tables are read once: one short row a zone is kept, and the newest
    ingestion of all is taken from these.
    """
    m = mix.where(F.col("datetime").isNotNull()).groupBy("zone").agg(
        F.max("datetime").alias("last_mix_datetime"), F.max("ingestion_timestamp").alias("mix_ingestion")
    )
    f = flows.groupBy("zone").agg(
        F.max("datetime").alias("last_flow_datetime"), F.max("ingestion_timestamp").alias("flow_ingestion")
    )
    both = m.alias("m").join(f.alias("f"), F.col("m.zone").eqNullSafe(F.col("f.zone")), "full_outer")
    zone = F.coalesce(F.col("m.zone"), F.col("f.zone"))
    last_ingestion = F.greatest("mix_ingestion", "flow_ingestion")
    per_zone = both.select(zone.alias("zone"), "last_mix_datetime", "last_flow_datetime", last_ingestion.alias("last_ingestion"))
    checkpoint_root(mix.sparkSession)
    per_zone = per_zone.checkpoint()
    newest = per_zone.agg(F.max("last_ingestion")).first()[0]
    return per_zone.withColumn("lag_hours", _hours_between(F.lit(newest).cast("timestamp"), F.col("last_ingestion")))


def first_delivery_delay_daily(records: DataFrame) -> DataFrame:
    """Per zone and UTC day: how long after each hour its first delivery was ingested.

    Works on every delivery (hour records before deduplication): the first
    delivery of an hour is its least ingestion instant.  Delays are in
    hours; ``hours`` counts the distinct hours of the day.
    """
    rows = records.where(F.col("datetime").isNotNull() & F.col("ingestion_timestamp").isNotNull())
    first = rows.groupBy("zone", "datetime").agg(F.min("ingestion_timestamp").alias("first_ingestion"))
    delay = first.select("zone", utc_date("datetime").alias("date"), _hours_between(F.col("first_ingestion"), F.col("datetime")).alias("d"))
    return delay.groupBy("zone", "date").agg(
        F.count("*").alias("hours"), F.avg("d").alias("mean_delay_hours"), F.max("d").alias("max_delay_hours")
    )


# Reference SQL (DuckDB) for the monitoring reports.

DATA_FRESHNESS_SQL = f"""
WITH m AS (SELECT zone, max(datetime) AS last_mix_datetime, max(ingestion_timestamp) AS mi
           FROM ({SILVER_MIX_SQL}) WHERE datetime IS NOT NULL GROUP BY 1),
f AS (SELECT zone, max(datetime) AS last_flow_datetime, max(ingestion_timestamp) AS fi FROM ({SILVER_FLOWS_SQL}) GROUP BY 1),
z AS (SELECT coalesce(m.zone, f.zone) AS zone, last_mix_datetime, last_flow_datetime, greatest(mi, fi) AS last_ingestion
      FROM m FULL OUTER JOIN f ON m.zone IS NOT DISTINCT FROM f.zone)
SELECT *, epoch_us((SELECT max(last_ingestion) FROM z) - last_ingestion) / 3600000000.0 AS lag_hours FROM z"""

FIRST_DELIVERY_DELAY_DAILY_SQL = f"""
WITH r AS (SELECT * FROM ({MIX_HOUR_RECORDS_SQL}) WHERE datetime IS NOT NULL AND ingestion_timestamp IS NOT NULL),
h AS (SELECT zone, datetime, min(ingestion_timestamp) AS fi FROM r GROUP BY 1, 2)
SELECT zone, CAST(datetime AS DATE) AS date, count(*) AS hours,
       avg(epoch_us(fi - datetime) / 3600000000.0) AS mean_delay_hours,
       max(epoch_us(fi - datetime) / 3600000000.0) AS max_delay_hours
FROM h GROUP BY 1, 2"""
