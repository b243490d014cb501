"""How deliveries of the same hour differ: revision counts, their daily impact,
update-stamp regressions and mix-versus-flows reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.measures import row_total
from gridlake.functions.time import utc_date
from gridlake.plans.silver import MIX_HOUR_RECORDS_SQL, SILVER_FLOWS_SQL, SILVER_MIX_SQL
from gridlake.schemas import SOURCES


def _delivery_order():
    return F.struct(F.col("file_path"), F.col("position"))


def revision_counts(records: DataFrame) -> DataFrame:
    """Per zone-hour: deliveries, files, first and last total, and whether values changed.

    First and last follow file path, then position (the order Silver uses).
    ``revised`` compares the ten sources of all deliveries, a null
    differing from a number and two nulls being equal, using only per-source
    counts and extremes, which aggregate map-side.
    """
    rows = records.where(F.col("datetime").isNotNull()).withColumn("total", row_total(SOURCES))
    per_source = []
    for s in SOURCES:
        per_source += [F.count(s).alias(f"n_{s}"), F.min(s).alias(f"lo_{s}"), F.max(s).alias(f"hi_{s}")]
    agg = rows.groupBy("zone", "datetime").agg(
        F.count("*").alias("records"),
        F.count_distinct("file_path").alias("files"),
        F.min_by("total", _delivery_order()).alias("first_total_mw"),
        F.max_by("total", _delivery_order()).alias("last_total_mw"),
        *per_source,
    )
    # A source differs between deliveries exactly when it mixes nulls with
    # numbers, or its least and greatest numbers differ.
    revised = F.lit(False)
    for s in SOURCES:
        n = F.col(f"n_{s}")
        revised = revised | ((n > 0) & (n < F.col("records"))) | (F.col(f"lo_{s}") != F.col(f"hi_{s}"))
    return agg.select(
        "zone",
        "datetime",
        "records",
        "files",
        "first_total_mw",
        "last_total_mw",
        F.coalesce(revised, F.lit(False)).alias("revised"),
    )


def revision_impact_daily(counts: DataFrame) -> DataFrame:
    """How much revisions moved each zone's daily generation total."""
    daily = counts.withColumn("date", utc_date("datetime")).groupBy("zone", "date").agg(
        F.count("*").alias("hours"),
        F.count_if("revised").alias("revised_hours"),
        F.sum("first_total_mw").alias("first_total_mwh"),
        F.sum("last_total_mw").alias("final_total_mwh"),
    )
    return daily.withColumn("change_mwh", F.col("final_total_mwh") - F.col("first_total_mwh"))


def updated_at_regressions(records: DataFrame) -> DataFrame:
    """Zone-hours whose winning delivery carries an older update stamp than one it replaced."""
    rows = records.where(F.col("datetime").isNotNull())
    agg = rows.groupBy("zone", "datetime").agg(
        F.max_by(F.struct("updatedAt", "file_path"), _delivery_order()).alias("win"),
        F.max("updatedAt").alias("max_updated_at"),
    )
    return agg.where(
        F.col("win.updatedAt").isNotNull() & (F.col("win.updatedAt") < F.col("max_updated_at"))
    ).select(
        "zone",
        "datetime",
        F.col("win.updatedAt").alias("winning_updated_at"),
        "max_updated_at",
        F.col("win.file_path").alias("winning_file"),
    )


def mix_flow_reconciliation(mix: DataFrame, flows: DataFrame) -> DataFrame:
    """Mix-reported import and export totals against the per-counterparty flow sums.

    Flows are summed to (zone, datetime) before the join, so the join meets
    one row per zone-hour on each side.
    """
    hourly = flows.groupBy("zone", "datetime").agg(
        F.sum(F.when(F.col("direction") == "import", F.col("power_mw"))).alias("flow_imports"),
        F.sum(F.when(F.col("direction") == "export", F.col("power_mw"))).alias("flow_exports"),
    )
    m = mix.where(F.col("datetime").isNotNull()).select(
        "zone", "datetime", F.col("flows_imports").alias("mix_imports"), F.col("flows_exports").alias("mix_exports")
    )
    h = hourly.alias("h")
    on = m["zone"].eqNullSafe(h["zone"]) & (m["datetime"] == h["datetime"])
    joined = m.join(h, on, "left")
    return joined.select(
        m["zone"],
        m["datetime"],
        "mix_imports",
        "flow_imports",
        (F.col("mix_imports") - F.col("flow_imports")).alias("import_diff"),
        "mix_exports",
        "flow_exports",
        (F.col("mix_exports") - F.col("flow_exports")).alias("export_diff"),
    )


# Reference SQL (DuckDB) for the revision reports, built on the Silver reference SQL.

_TOTAL = " + ".join(f'coalesce("{s}", 0)' for s in SOURCES)
_VALUES = "row(" + ", ".join(f'"{s}"' for s in SOURCES) + ")"

REVISION_COUNTS_SQL = f"""WITH r AS (SELECT *, {_TOTAL} AS total, {_VALUES} AS v
                     FROM ({MIX_HOUR_RECORDS_SQL}) WHERE datetime IS NOT NULL)
SELECT zone, datetime, count(*) AS records, count(DISTINCT file_path) AS files,
       arg_min(total, row(file_path, position)) AS first_total_mw,
       arg_max(total, row(file_path, position)) AS last_total_mw,
       count(DISTINCT v) > 1 AS revised
FROM r GROUP BY 1, 2"""

REVISION_IMPACT_DAILY_SQL = f"""WITH c AS ({REVISION_COUNTS_SQL})
SELECT zone, CAST(datetime AS DATE) AS date, count(*) AS hours, count(*) FILTER (WHERE revised) AS revised_hours,
       sum(first_total_mw) AS first_total_mwh, sum(last_total_mw) AS final_total_mwh,
       sum(last_total_mw) - sum(first_total_mw) AS change_mwh
FROM c GROUP BY 1, 2"""

UPDATED_AT_REGRESSIONS_SQL = f"""WITH r AS (SELECT * FROM ({MIX_HOUR_RECORDS_SQL}) WHERE datetime IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY zone, datetime ORDER BY file_path DESC, position DESC) AS rn,
             max(updatedAt) OVER (PARTITION BY zone, datetime) AS mx FROM r)
SELECT zone, datetime, updatedAt AS winning_updated_at, mx AS max_updated_at, file_path AS winning_file
FROM w WHERE rn = 1 AND updatedAt IS NOT NULL AND updatedAt < mx"""

MIX_FLOW_RECONCILIATION_SQL = f"""WITH sm AS ({SILVER_MIX_SQL}), sf AS ({SILVER_FLOWS_SQL}),
h AS (SELECT zone, datetime, sum(power_mw) FILTER (WHERE direction = 'import') AS fi,
             sum(power_mw) FILTER (WHERE direction = 'export') AS fe FROM sf GROUP BY 1, 2)
SELECT m.zone, m.datetime, m.flows_imports AS mix_imports, h.fi AS flow_imports, m.flows_imports - h.fi AS import_diff,
       m.flows_exports AS mix_exports, h.fe AS flow_exports, m.flows_exports - h.fe AS export_diff
FROM sm m LEFT JOIN h ON m.zone IS NOT DISTINCT FROM h.zone AND m.datetime = h.datetime
WHERE m.datetime IS NOT NULL"""
