"""Where stored rows come from and how they changed: Gold provenance, a change feed, and the worth of estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.time import utc_date
from gridlake.operators.dedup import keep_latest
from gridlake.plans.silver import RECENCY, flow_hour_entries_sql, mix_hour_records_sql
from gridlake.schemas import FLOW_KEY, MIX_KEY, SILVER_MIX, SOURCES
from gridlake.sources.bronze import folder_date

#: Columns of Silver mix that carry values, as opposed to keys and stamps.
VALUES = tuple(SILVER_MIX.fieldNames()[: SILVER_MIX.fieldNames().index("zone")])


def gold_lineage(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Which stored files supplied each zone's day in each Gold table, and for which hours.

    Takes mix hour records and flow entries before deduplication. A file whose
    hours were all replaced later has no row; a null date has no hours to list.
    """
    order = [F.col(c) for c in RECENCY]
    columns = ["zone", "datetime", "file_path"]
    mix = keep_latest(records.select(*columns, "position"), MIX_KEY, order).select(F.lit("gold_relative_mix").alias("dataset"), *columns)
    table = F.when(F.col("direction") == "import", F.lit("gold_imports")).otherwise(F.lit("gold_exports"))
    flows = keep_latest(entries.select(*FLOW_KEY, *RECENCY), FLOW_KEY, order).select(table.alias("dataset"), *columns)
    rows = mix.unionByName(flows).withColumn("date", utc_date("datetime"))
    return rows.groupBy("dataset", "zone", "date", "file_path").agg(
        F.count("*").alias("silver_rows"), F.array_sort(F.collect_set("datetime")).alias("reference_datetimes")
    )


def silver_mix_changes(records: DataFrame) -> DataFrame:
    """Rows of Silver mix that each day's new files insert or update, with their values after that day.

    Files sort by their ingestion date, so the last record of a day is what Silver
    mix holds after it. Stamps don't count as changes.
    """
    rows = records.select(folder_date(F.col("file_path")).alias("batch_date"), *RECENCY, *MIX_KEY, *VALUES)
    arrival = Window.partitionBy(*MIX_KEY).orderBy(*RECENCY)
    batch = F.struct("batch_date")
    after = rows.withColumn("more", F.lead(batch).over(arrival).eqNullSafe(batch)).where(~F.col("more"))
    values = F.struct(*VALUES)
    seen = after.withColumn("before", F.lag(values).over(arrival))
    change = F.when(F.col("before").isNull(), F.lit("insert")).when(~F.col("before").eqNullSafe(values), F.lit("update"))
    return seen.withColumn("change", change).where(F.col("change").isNotNull()).select("batch_date", "change", *MIX_KEY, *VALUES)


def estimation_accuracy(records: DataFrame) -> DataFrame:
    """How far estimates were from the values that replaced them, per zone, estimation method and source.

    Only hours whose final record isn't an estimate count. Every delivery of an
    estimate counts, for each source that both records have.
    """
    last_first = Window.partitionBy(*MIX_KEY).orderBy(*(F.desc_nulls_last(c) for c in RECENCY))
    rows = records.where(F.col("datetime").isNotNull()).select(*MIX_KEY, *RECENCY, "isEstimated", "estimationMethod", *SOURCES)
    rows = rows.withColumn("final", F.first(F.struct("isEstimated", *SOURCES)).over(last_first))
    estimates = rows.where(F.col("isEstimated") & ~F.coalesce(F.col("final.isEstimated"), F.lit(False)))
    pairs = F.array(*(F.struct(F.lit(s).alias("source"), F.col(f"final.{s}").alias("final"), (F.col(s) - F.col(f"final.{s}")).alias("off")) for s in SOURCES))
    compared = estimates.select("zone", "estimationMethod", F.inline(pairs)).where(F.col("off").isNotNull())
    return compared.groupBy("zone", "estimationMethod", "source").agg(
        F.count("*").alias("comparisons"), F.avg("final").alias("final_mean_mw"), F.avg("off").alias("bias_mw"), F.avg(F.abs("off")).alias("mae_mw")
    )


# Reference SQL (DuckDB) for the reports above.

GOLD_LINEAGE_SQL = f"""
WITH m AS (SELECT * FROM ({mix_hour_records_sql()})
           QUALIFY row_number() OVER (PARTITION BY zone, datetime ORDER BY file_path DESC, position DESC NULLS LAST) = 1),
f AS (SELECT * FROM ({flow_hour_entries_sql()})
      QUALIFY row_number() OVER (PARTITION BY zone, datetime, direction, flow_zone ORDER BY file_path DESC, position DESC) = 1),
r AS (SELECT 'gold_relative_mix' AS dataset, zone, datetime, file_path FROM m
      UNION ALL SELECT 'gold_' || direction || 's', zone, datetime, file_path FROM f)
SELECT dataset, zone, CAST(datetime AS DATE) AS date, file_path, count(*) AS silver_rows,
       coalesce(list_sort(list(DISTINCT datetime) FILTER (WHERE datetime IS NOT NULL)), []) AS reference_datetimes
FROM r GROUP BY ALL"""

_VALUES = ", ".join(f'"{v}"' for v in VALUES)

SILVER_MIX_CHANGES_SQL = f"""
WITH r AS (
  SELECT CAST(regexp_replace(regexp_extract(file_path, 'year=\\d+/month=\\d+/day=\\d+'), '[a-z]+=(\\d+)/[a-z]+=(\\d+)/[a-z]+=(\\d+)', '\\1-\\2-\\3') AS DATE) AS batch_date, *
  FROM ({mix_hour_records_sql()})
), b AS (
  SELECT DISTINCT ON (batch_date, zone, datetime) * FROM r ORDER BY batch_date, zone, datetime, file_path DESC, position DESC NULLS LAST
), c AS (
  SELECT *, lag(row({_VALUES})) OVER w AS earlier, row_number() OVER w AS n FROM b WINDOW w AS (PARTITION BY zone, datetime ORDER BY batch_date)
)
SELECT batch_date, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change, zone, datetime, {_VALUES}
FROM c WHERE n = 1 OR earlier IS DISTINCT FROM row({_VALUES})"""

ESTIMATION_ACCURACY_SQL = f"""
WITH r AS (SELECT * FROM ({mix_hour_records_sql()}) WHERE datetime IS NOT NULL),
f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY zone, datetime ORDER BY file_path DESC, position DESC) = 1),
e AS (
  SELECT r.zone, r.estimationMethod, unnest([{", ".join(f"{{'source': '{s}', 'mw': r.\"{s}\", 'final': f.\"{s}\"}}" for s in SOURCES)}]) AS x
  FROM r JOIN f ON r.datetime = f.datetime AND r.zone IS NOT DISTINCT FROM f.zone
  WHERE r.isEstimated AND f.isEstimated IS DISTINCT FROM TRUE
)
SELECT zone, estimationMethod, x.source AS source, count(*) AS comparisons, avg(x.final) AS final_mean_mw,
       avg(x.mw - x.final) AS bias_mw, avg(abs(x.mw - x.final)) AS mae_mw
FROM e WHERE x.mw IS NOT NULL AND x.final IS NOT NULL GROUP BY ALL"""
