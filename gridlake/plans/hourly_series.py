"""Hourly series per zone from Silver mix: demand, gap filling and unexpected values.

Rows without a datetime are left out. A null zone is a zone like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.measures import row_total, zero_if_null
from gridlake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, is_whole_utc_hour
from gridlake.plans.silver import SILVER_MIX_SQL
from gridlake.schemas import SOURCES

# Hours of a gap that one row holds before they become rows of their own.
_GAP_BLOCK = 10_000


def hourly_demand(mix: DataFrame) -> DataFrame:
    """Electricity used per zone and hour: generation, net storage discharge and net imports.

    Nulls count as 0, but an hour without any generation value has no demand.
    """
    generation = F.when(F.coalesce(*SOURCES).isNotNull(), row_total(SOURCES))
    supplied = row_total(["hydro_storage_discharge", "battery_storage_discharge"])
    storage = supplied - row_total(["hydro_storage_charge", "battery_storage_charge"])
    imports = zero_if_null("flows_imports") - zero_if_null("flows_exports")
    parts = mix.where(F.col("datetime").isNotNull()).select(
        "zone", "datetime", generation.alias("generation_mw"), storage.alias("storage_mw"), imports.alias("net_imports_mw")
    )
    return parts.withColumn("demand_mw", F.col("generation_mw") + F.col("storage_mw") + F.col("net_imports_mw"))


def _complete(mix: DataFrame) -> DataFrame:
    """A row for every whole hour from a zone's first to its last, ``observed`` or not.

    Each row fills the gap up to the zone's next one, so no calendar is joined.
    """
    hour = F.col("hour")
    rows = mix.where(is_whole_utc_hour("datetime")).select("zone", F.floor(F.unix_micros("datetime") / F.lit(MICROS_PER_HOUR)).alias("hour"), *SOURCES)
    following = F.lead("hour").over(Window.partitionBy("zone").orderBy("hour"))
    rows = rows.withColumn("missing", F.coalesce(following - hour - 1, F.lit(0)))
    # Long gaps unfold in two steps, so that no array grows with the length of a gap.
    blocks = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("missing"), F.lit(_GAP_BLOCK))))
    steps = F.sequence(F.col("start"), F.least(F.col("start") + _GAP_BLOCK - 1, F.col("missing")))
    hours = blocks.withColumn("step", F.explode(steps)).withColumn("observed", F.col("step") == 0)
    return hours.select("zone", (hour + F.col("step")).alias("hour"), "observed", *(F.when(F.col("observed"), F.col(s)).alias(s) for s in SOURCES))


def gap_filled_mix(mix: DataFrame) -> DataFrame:
    """Every hour of each zone's generation, missing values filled from the nearest days.

    A missing value becomes the mean of the source's nearest earlier and later
    value at the same UTC hour of the day, or the only one there is. Filled
    values never serve to fill others.
    """
    same_hour = Window.partitionBy("zone", F.pmod("hour", F.lit(24)))
    # Both windows look back, one of them in reversed order: a frame up to the end is recomputed for every row.
    before = same_hour.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    after = same_hour.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    near = _complete(mix).select(
        "*",
        *(F.last(s, ignorenulls=True).over(before).alias(f"{s}_before") for s in SOURCES),
        *(F.last(s, ignorenulls=True).over(after).alias(f"{s}_after") for s in SOURCES),
    )

    def fill(s: str) -> Column:
        earlier, later = F.col(f"{s}_before"), F.col(f"{s}_after")
        return F.coalesce(F.col(s), (earlier + later) / 2, earlier, later)

    filled = [(F.col(s).isNull() & F.coalesce(f"{s}_before", f"{s}_after").isNotNull()).cast("int") for s in SOURCES]
    when = F.timestamp_micros((F.col("hour") * MICROS_PER_HOUR).cast("long")).alias("datetime")
    return near.select("zone", when, "observed", *(fill(s).alias(s) for s in SOURCES), sum(filled[1:], filled[0]).alias("filled_values"))


def _median(ordered: Column) -> Column:
    """Median of a sorted array; null if it is empty."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unexpected_generation(mix: DataFrame, days: int = 28, least: int = 7, spreads: float = 6) -> DataFrame:
    """Generation per zone, hour and source beside what the zone reported at that time on recent days.

    The expected value is the median of up to ``days`` earlier days, the spread
    the median distance from it. A value further off than ``spreads`` spreads is
    unexpected; with fewer than ``least`` earlier values that stays open.
    """
    micros = F.unix_micros("datetime")
    rows = mix.where(F.col("datetime").isNotNull())
    recent = Window.partitionBy("zone", F.pmod(micros, F.lit(MICROS_PER_DAY))).orderBy(F.floor(micros / F.lit(MICROS_PER_DAY))).rangeBetween(-days, -1)
    past = rows.select("zone", "datetime", *SOURCES, F.collect_list(F.struct(*SOURCES)).over(recent).alias("past"))
    by_source = [
        F.struct(F.lit(s).alias("source"), F.col(s).alias("mw"), F.array_sort(F.filter(F.col("past")[s], lambda x: x.isNotNull())).alias("earlier")) for s in SOURCES
    ]
    found = past.select("zone", "datetime", F.inline(F.array(*by_source))).where(F.col("mw").isNotNull())
    found = found.withColumn("compared", F.size("earlier")).withColumn("expected_mw", _median(F.col("earlier")))
    off = F.array_sort(F.transform("earlier", lambda x: F.abs(x - F.col("expected_mw"))))
    found = found.withColumn("off", off).withColumn("spread_mw", _median(F.col("off")))
    unexpected = F.when(F.col("compared") >= least, F.abs(F.col("mw") - F.col("expected_mw")) > spreads * F.col("spread_mw"))
    return found.select("zone", "datetime", "source", "mw", "compared", "expected_mw", "spread_mw", unexpected.alias("unexpected"))


# Reference SQL (DuckDB) for the series above.

_TOTAL = " + ".join(f'coalesce("{s}", 0)' for s in SOURCES)
_ANY = "coalesce(" + ", ".join(f'"{s}"' for s in SOURCES) + ") IS NOT NULL"

HOURLY_DEMAND_SQL = f"""
WITH m AS (
  SELECT zone, datetime, CASE WHEN {_ANY} THEN {_TOTAL} END AS generation_mw,
         coalesce(hydro_storage_discharge, 0) + coalesce(battery_storage_discharge, 0)
           - coalesce(hydro_storage_charge, 0) - coalesce(battery_storage_charge, 0) AS storage_mw,
         coalesce(flows_imports, 0) - coalesce(flows_exports, 0) AS net_imports_mw
  FROM ({SILVER_MIX_SQL}) WHERE datetime IS NOT NULL
)
SELECT *, generation_mw + storage_mw + net_imports_mw AS demand_mw FROM m"""


def _near(s: str) -> str:
    hours = "(PARTITION BY zone, hour(datetime) ORDER BY datetime ROWS BETWEEN"
    return (
        f'last_value("{s}" IGNORE NULLS) OVER {hours} UNBOUNDED PRECEDING AND 1 PRECEDING) AS "{s}_before", '
        f'first_value("{s}" IGNORE NULLS) OVER {hours} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS "{s}_after"'
    )


GAP_FILLED_MIX_SQL = f"""
WITH m AS (SELECT * FROM ({SILVER_MIX_SQL}) WHERE datetime = date_trunc('hour', datetime)),
c AS (SELECT zone, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime FROM m GROUP BY zone),
h AS (SELECT c.zone, c.datetime, m.datetime IS NOT NULL AS observed, {", ".join(f'm."{s}"' for s in SOURCES)}
      FROM c LEFT JOIN m ON m.datetime = c.datetime AND m.zone IS NOT DISTINCT FROM c.zone),
n AS (SELECT *, {", ".join(map(_near, SOURCES))} FROM h)
SELECT zone, datetime, observed,
       {", ".join(f'coalesce("{s}", ("{s}_before" + "{s}_after") / 2, "{s}_before", "{s}_after") AS "{s}"' for s in SOURCES)},
       CAST({" + ".join(f'CAST("{s}" IS NULL AND coalesce("{s}_before", "{s}_after") IS NOT NULL AS INTEGER)' for s in SOURCES)} AS INTEGER) AS filled_values
FROM n"""

UNEXPECTED_GENERATION_SQL = f"""
WITH l AS (
  SELECT * FROM (SELECT zone, datetime, {", ".join(f'"{s}"' for s in SOURCES)} FROM ({SILVER_MIX_SQL}) WHERE datetime IS NOT NULL)
  UNPIVOT (mw FOR source IN ({", ".join(f'"{s}"' for s in SOURCES)}))
), p AS (
  SELECT l.zone, l.datetime, l.source, l.mw, e.mw AS earlier
  FROM (SELECT *, unnest(range(1, 29)) AS days FROM l) l
  LEFT JOIN l e ON e.source = l.source AND e.zone IS NOT DISTINCT FROM l.zone AND e.datetime = l.datetime - to_days(CAST(l.days AS INTEGER))
), x AS (
  SELECT zone, datetime, source, any_value(mw) AS mw, CAST(count(earlier) AS INTEGER) AS compared, median(earlier) AS expected_mw,
         list(earlier) FILTER (WHERE earlier IS NOT NULL) AS values
  FROM p GROUP BY zone, datetime, source
), y AS (
  SELECT * EXCLUDE (values), list_median(list_transform(values, lambda v: abs(v - expected_mw))) AS spread_mw FROM x
)
SELECT *, CASE WHEN compared >= 7 THEN abs(mw - expected_mw) > 6 * spread_mw END AS unexpected FROM y"""
