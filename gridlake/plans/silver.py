"""Bronze documents to the typed hourly Silver tables.

Input frames hold one row per stored document with its ``file_path`` (see
``gridlake.schemas.MIX_DOCUMENT_ROW`` / ``FLOW_DOCUMENT_ROW``), whether they
come from the stored document table or from a recursive JSON scan of the
Bronze folders.  A revision of an hour wins over an earlier one when its
file sorts later by path, then by its position in ``history``; paths start
with the ingestion date and stamp, so this is arrival order.  The hour's
``updatedAt`` plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.time import date_partition_columns, parse_utc
from gridlake.operators.conform import conform
from gridlake.operators.dedup import keep_latest
from gridlake.schemas import (
    FLOW_KEY,
    MIX_KEY,
    SILVER_FLOWS,
    SILVER_MIX,
    SOURCES,
)

METADATA_SUFFIX = ".metadata.json"

# Recency order shared by both Silver tables: later file, then later element.
RECENCY = ("file_path", "position")


def documents_only(docs: DataFrame) -> DataFrame:
    """Drop the ``.metadata.json`` side files, which are not documents."""
    return docs.where(~F.col("file_path").endswith(METADATA_SUFFIX))


def _common(h: Column) -> list[Column]:
    return [
        F.col("zone"),
        parse_utc(h["datetime"]).alias("datetime"),
        parse_utc(h["updatedAt"]).alias("updatedAt"),
        parse_utc(F.coalesce(F.col("ingestion_timestamp"), h["ingestion_timestamp"])).alias("ingestion_timestamp"),
        F.col("temporalGranularity"),
    ]


def _with_date_parts(df: DataFrame, after: list[str]) -> DataFrame:
    # Date parts read the parsed column, so the text is parsed only once.
    return df.select(*[F.col(c) for c in df.columns if c not in after], *date_partition_columns(F.col("datetime")), *after)


def mix_hour_records(docs: DataFrame) -> DataFrame:
    """Every hour of every mix document as a typed row, before deduplication.

    Columns are ``file_path``, ``position`` (0-based, null for a document
    with an empty ``history``, which still gives one row) and the Silver mix
    columns.  Estimation flags come from the hour, else from inside ``mix``;
    an absent storage or flow struct gives nulls.
    """
    exploded = documents_only(docs).select(
        "file_path",
        "zone",
        "temporalGranularity",
        "ingestion_timestamp",
        F.posexplode_outer("history").alias("position", "h"),
    )
    h = F.col("h")
    m = h["mix"]
    rows = exploded.select(
        "file_path",
        F.col("position").cast("int").alias("position"),
        F.coalesce(h["isEstimated"], m["isEstimated"]).alias("isEstimated"),
        F.coalesce(h["estimationMethod"], m["estimationMethod"]).alias("estimationMethod"),
        F.coalesce(h["breakdownType"], m["breakdownType"]).alias("breakdownType"),
        *[m[s].alias(s) for s in SOURCES],
        m["hydro storage"]["charge"].alias("hydro_storage_charge"),
        m["hydro storage"]["discharge"].alias("hydro_storage_discharge"),
        m["battery storage"]["charge"].alias("battery_storage_charge"),
        m["battery storage"]["discharge"].alias("battery_storage_discharge"),
        m["flows"]["imports"].alias("flows_imports"),
        m["flows"]["exports"].alias("flows_exports"),
        *_common(h),
    )
    return _with_date_parts(rows, [])


def flow_hour_entries(docs: DataFrame) -> DataFrame:
    """Every non-null counterparty value of every flow document as a long row.

    One row per entry of an hour's ``import`` and ``export`` maps; the map
    key is the counterparty code, kept whole.  Null maps, empty maps and
    empty histories give no rows; null values are dropped, zeros stay.
    """
    exploded = documents_only(docs).select(
        "file_path",
        "zone",
        "temporalGranularity",
        "ingestion_timestamp",
        F.posexplode("history").alias("position", "h"),
    )
    h = F.col("h")

    def side(direction: str) -> Column:
        entries = F.map_entries(h[direction])
        tagged = F.transform(
            entries,
            lambda e: F.struct(
                F.lit(direction).alias("direction"),
                e["key"].alias("flow_zone"),
                e["value"].alias("power_mw"),
            ),
        )
        return F.coalesce(tagged, F.array())

    # Times are parsed once per hour, before the hour fans out into entries.
    hours = _with_date_parts(
        exploded.select(
            "file_path",
            F.col("position").cast("int").alias("position"),
            *_common(h),
            F.filter(F.concat(side("import"), side("export")), lambda e: e["power_mw"].isNotNull()).alias("entries"),
        ),
        ["entries"],
    )
    return hours.select(
        "file_path",
        "position",
        F.inline("entries"),
        "zone",
        "datetime",
        "updatedAt",
        "ingestion_timestamp",
        "temporalGranularity",
        "year",
        "month",
        "day",
    )


def latest_mix(records: DataFrame) -> DataFrame:
    """Silver mix from hour records: the whole latest row per (zone, datetime)."""
    return conform(keep_latest(records, MIX_KEY, [F.col(c) for c in RECENCY]), SILVER_MIX)


def latest_flows(entries: DataFrame) -> DataFrame:
    """Silver flows from entries: the latest non-null value per key."""
    return conform(keep_latest(entries, FLOW_KEY, [F.col(c) for c in RECENCY]), SILVER_FLOWS)


def silver_mix(docs: DataFrame) -> DataFrame:
    """One typed row per (zone, datetime): the latest revision, nulls included."""
    return latest_mix(mix_hour_records(docs))


def silver_flows(docs: DataFrame) -> DataFrame:
    """One row per (zone, datetime, direction, flow_zone) with the latest non-null value.

    Nulls are dropped before deduplication, so a counterparty that a newer
    document omits or nulls keeps its older value.
    """
    return latest_flows(flow_hour_entries(docs))


# Reference SQL (DuckDB) stating what the Silver tables hold, computed from
# the stored document tables by a route independent of the code above.

_TS = "(CAST({0} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"

def mix_hour_records_sql(doc_filter: str = "TRUE", source: str = "mix_docs") -> str:
    """Hour records of the mix documents of ``source`` passing ``doc_filter`` (a SQL condition)."""
    return f"""
WITH docs AS (
  SELECT * FROM {source} WHERE NOT ends_with(file_path, '.metadata.json') AND ({doc_filter})
), idx AS (
  SELECT *, unnest(CASE WHEN coalesce(len(history), 0) = 0 THEN [NULL::BIGINT]
                        ELSE range(len(history)) END) AS i
  FROM docs
), r AS (
  SELECT file_path, CAST(i AS INTEGER) AS position, history[i + 1] AS e, zone,
         temporalGranularity, ingestion_timestamp AS doc_its
  FROM idx
)
SELECT file_path, position,
  coalesce(e.isEstimated, e.mix.isEstimated) AS isEstimated,
  coalesce(e.estimationMethod, e.mix.estimationMethod) AS estimationMethod,
  coalesce(e.breakdownType, e.mix.breakdownType) AS breakdownType,
  e.mix.nuclear AS nuclear, e.mix.geothermal AS geothermal, e.mix.biomass AS biomass,
  e.mix.coal AS coal, e.mix.wind AS wind, e.mix.solar AS solar, e.mix.hydro AS hydro,
  e.mix.gas AS gas, e.mix.oil AS oil, e.mix."unknown" AS "unknown",
  e.mix."hydro storage".charge AS hydro_storage_charge,
  e.mix."hydro storage".discharge AS hydro_storage_discharge,
  e.mix."battery storage".charge AS battery_storage_charge,
  e.mix."battery storage".discharge AS battery_storage_discharge,
  e.mix.flows.imports AS flows_imports,
  e.mix.flows.exports AS flows_exports,
  zone,
  {_TS.format("e.datetime")} AS datetime,
  {_TS.format("e.updatedAt")} AS updatedAt,
  {_TS.format("coalesce(doc_its, e.ingestion_timestamp)")} AS ingestion_timestamp,
  temporalGranularity,
  CAST(year({_TS.format("e.datetime")}) AS INTEGER) AS year,
  CAST(month({_TS.format("e.datetime")}) AS TINYINT) AS month,
  CAST(day({_TS.format("e.datetime")}) AS TINYINT) AS day
FROM r
"""


def silver_mix_sql(doc_filter: str = "TRUE", source: str = "mix_docs") -> str:
    return f"""
WITH rec AS ({mix_hour_records_sql(doc_filter, source)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zone, datetime
                               ORDER BY file_path DESC, position DESC NULLS LAST) AS rn
  FROM rec
)
SELECT * EXCLUDE (rn, file_path, position) FROM ranked WHERE rn = 1
"""


def flow_hour_entries_sql(doc_filter: str = "TRUE", source: str = "flow_docs") -> str:
    """Flow entries of the flow documents of ``source`` passing ``doc_filter`` (a SQL condition)."""
    return f"""
WITH docs AS (
  SELECT * FROM {source} WHERE NOT ends_with(file_path, '.metadata.json') AND ({doc_filter})
), idx AS (
  SELECT *, unnest(range(coalesce(len(history), 0))) AS i FROM docs
), h AS (
  SELECT file_path, CAST(i AS INTEGER) AS position, history[i + 1] AS e, zone,
         temporalGranularity, ingestion_timestamp AS doc_its
  FROM idx
), kv AS (
  SELECT h.*, 'import' AS direction, unnest(map_keys(e."import")) AS flow_zone,
         unnest(map_values(e."import")) AS power_mw FROM h
  UNION ALL
  SELECT h.*, 'export' AS direction, unnest(map_keys(e."export")) AS flow_zone,
         unnest(map_values(e."export")) AS power_mw FROM h
)
SELECT file_path, position, direction, flow_zone, power_mw, zone,
  {_TS.format("e.datetime")} AS datetime,
  {_TS.format("e.updatedAt")} AS updatedAt,
  {_TS.format("coalesce(doc_its, e.ingestion_timestamp)")} AS ingestion_timestamp,
  temporalGranularity,
  CAST(year({_TS.format("e.datetime")}) AS INTEGER) AS year,
  CAST(month({_TS.format("e.datetime")}) AS TINYINT) AS month,
  CAST(day({_TS.format("e.datetime")}) AS TINYINT) AS day
FROM kv WHERE power_mw IS NOT NULL
"""


def silver_flows_sql(doc_filter: str = "TRUE", source: str = "flow_docs") -> str:
    return f"""
WITH ent AS ({flow_hour_entries_sql(doc_filter, source)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zone, datetime, direction, flow_zone
                               ORDER BY file_path DESC, position DESC) AS rn
  FROM ent
)
SELECT * EXCLUDE (rn, file_path, position) FROM ranked WHERE rn = 1
"""


MIX_HOUR_RECORDS_SQL = mix_hour_records_sql()
SILVER_MIX_SQL = silver_mix_sql()
FLOW_HOUR_ENTRIES_SQL = flow_hour_entries_sql()
SILVER_FLOWS_SQL = silver_flows_sql()

# Documents stamped at or before 2026-04-01T00:00Z (own stamp, else the first hour's).
_AS_OF_FILTER = (
    "(CAST(coalesce(ingestion_timestamp, history[1].ingestion_timestamp) AS TIMESTAMPTZ)"
    " <= TIMESTAMPTZ '2026-04-01 00:00:00+00')"
)
AS_OF_SILVER_MIX_SQL = silver_mix_sql(_AS_OF_FILTER)
AS_OF_SILVER_FLOWS_SQL = silver_flows_sql(_AS_OF_FILTER)
