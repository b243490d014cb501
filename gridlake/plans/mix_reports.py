"""Reports over Silver mix: daily and monthly generation, shares, peaks and gaps.

Inputs are Silver mix frames (``gridlake.schemas.SILVER_MIX``).  Rows with
a null datetime (documents with an empty history) are left out of every
report here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.measures import percent, row_total, sum_or_zero
from gridlake.functions.time import MICROS_PER_HOUR, is_whole_utc_hour, utc_date, utc_month
from gridlake.operators.lookup import ZoneNames
from gridlake.plans.silver import MIX_HOUR_RECORDS_SQL, SILVER_MIX_SQL
from gridlake.sources.zones import ZONE_DIMENSION_SQL
from gridlake.schemas import RENEWABLE_SOURCES, SOURCES


def dated(mix: DataFrame) -> DataFrame:
    """Rows with a datetime, with their UTC date."""
    return mix.where(F.col("datetime").isNotNull()).withColumn("date", utc_date("datetime"))


def _total(cols=SOURCES) -> Column:
    return row_total(cols)


def _sum_of(cols) -> Column:
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return total


def monthly_relative_mix(mix: DataFrame) -> DataFrame:
    """Share of each source per zone and month, as a ratio of monthly sums."""
    sums = (
        mix.where(F.col("datetime").isNotNull())
        .withColumn("month", utc_month("datetime"))
        .groupBy("zone", "month")
        .agg(*[sum_or_zero(s).alias(s) for s in SOURCES])
    )
    total = _sum_of(SOURCES)
    return sums.select(
        "zone",
        "month",
        *[percent(F.col(s), total).alias(f"{s}_pct") for s in SOURCES],
        total.alias("total_mwh"),
    )


def daily_generation_totals(mix: DataFrame) -> DataFrame:
    """Daily energy per zone and source, the total, and the hours behind it."""
    sums = dated(mix).groupBy("zone", "date").agg(
        *[sum_or_zero(s).alias(f"{s}_mwh") for s in SOURCES],
        F.count("*").alias("hours"),
    )
    return sums.select(
        "zone",
        "date",
        *[f"{s}_mwh" for s in SOURCES],
        _sum_of([f"{s}_mwh" for s in SOURCES]).alias("total_mwh"),
        "hours",
    )


def daily_storage_totals(mix: DataFrame) -> DataFrame:
    """Daily charging and discharging energy of hydro and battery storage."""
    cols = ["hydro_storage_charge", "hydro_storage_discharge", "battery_storage_charge", "battery_storage_discharge"]
    any_storage = F.lit(False)
    for c in cols:
        any_storage = any_storage | F.col(c).isNotNull()
    return dated(mix).groupBy("zone", "date").agg(
        sum_or_zero("hydro_storage_charge").alias("hydro_charge_mwh"),
        sum_or_zero("hydro_storage_discharge").alias("hydro_discharge_mwh"),
        sum_or_zero("battery_storage_charge").alias("battery_charge_mwh"),
        sum_or_zero("battery_storage_discharge").alias("battery_discharge_mwh"),
        F.count_if(any_storage).alias("hours_with_storage"),
    )


def renewable_share_daily(mix: DataFrame) -> DataFrame:
    """Daily share of wind, solar, hydro, biomass and geothermal in generation."""
    sums = dated(mix).groupBy("zone", "date").agg(
        F.sum(_total(RENEWABLE_SOURCES)).alias("renewable_mwh"),
        F.sum(_total()).alias("total_mwh"),
    )
    return sums.select(
        "zone",
        "date",
        "renewable_mwh",
        "total_mwh",
        percent(F.col("renewable_mwh"), F.col("total_mwh")).alias("renewable_pct"),
    )


def peak_generation_hour_daily(mix: DataFrame) -> DataFrame:
    """The hour of highest total generation per zone and day (earliest on ties)."""
    hourly = dated(mix).withColumn("total", _total())
    return hourly.groupBy("zone", "date").agg(
        F.min_by("datetime", F.struct(-F.col("total"), F.col("datetime"))).alias("peak_datetime"),
        F.max("total").alias("peak_total_mw"),
        F.min("total").alias("min_total_mw"),
    )


def rolling_7day_generation(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day generation for each zone-day with data.

    Runs on the daily totals, one row per zone and day, so each zone's
    window holds at most one row per day of history.
    """
    renewable = _sum_of([f"{s}_mwh" for s in RENEWABLE_SOURCES])
    w = Window.partitionBy("zone").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    rolled = daily.select(
        "zone",
        "date",
        F.sum("total_mwh").over(w).alias("total_7d_mwh"),
        F.sum(renewable).over(w).alias("renewable_7d_mwh"),
        F.count("*").over(w).alias("days_7d"),
    )
    return rolled.withColumn("renewable_7d_pct", percent(F.col("renewable_7d_mwh"), F.col("total_7d_mwh")))


def source_ramp_daily(mix: DataFrame) -> DataFrame:
    """Largest hour-over-hour rise and fall of each source per zone and day.

    A ramp at t pairs the row at t with the row exactly one hour earlier,
    found by an equi-join on (zone, datetime) so the work spreads over all
    hours rather than one task per zone.
    """
    rows = mix.where(F.col("datetime").isNotNull())
    cur = rows.select("zone", "datetime", *[F.col(s).alias(f"c_{s}") for s in SOURCES])
    prev = rows.select(
        F.col("zone").alias("p_zone"),
        (F.col("datetime") + F.expr("INTERVAL 1 HOUR")).alias("p_next"),
        *[F.col(s).alias(f"p_{s}") for s in SOURCES],
    )
    paired = cur.join(prev, cur["zone"].eqNullSafe(prev["p_zone"]) & (cur["datetime"] == prev["p_next"]))
    ramps = paired.select(
        "zone",
        utc_date("datetime").alias("date"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("source"), (F.col(f"c_{s}") - F.col(f"p_{s}")).alias("ramp"))
                    for s in SOURCES
                ]
            )
        ),
    ).where(F.col("ramp").isNotNull())
    return ramps.groupBy("zone", "date", "source").agg(
        F.max("ramp").alias("max_rise_mw"),
        F.min("ramp").alias("max_fall_mw"),
        F.count("*").alias("ramps"),
    )


def hourly_mix_long(mix: DataFrame) -> DataFrame:
    """One row per zone, hour and reported (non-null) source."""
    rows = mix.where(F.col("datetime").isNotNull())
    long = rows.select(
        "zone",
        "datetime",
        F.col("isEstimated").alias("is_estimated"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("mw")) for s in SOURCES])),
    )
    return long.where(F.col("mw").isNotNull()).select("zone", "datetime", "source", "mw", "is_estimated")


def dominant_source_daily(daily: DataFrame) -> DataFrame:
    """The largest source of each zone-day with generation, and its share.

    Ties go to the earlier source in the fixed source order.
    """
    candidates = F.array(
        *[
            F.struct(F.col(f"{s}_mwh").alias("mwh"), F.lit(-i).alias("tie"), F.lit(s).alias("source"))
            for i, s in enumerate(SOURCES)
        ]
    )
    best = daily.where(F.col("total_mwh") > 0).select("zone", "date", "total_mwh", F.array_max(candidates).alias("b"))
    return best.select(
        "zone",
        "date",
        F.col("b.source").alias("source"),
        F.col("b.mwh").alias("mwh"),
        percent(F.col("b.mwh"), F.col("total_mwh")).alias("share_pct"),
    )


def zero_generation_hours(mix: DataFrame) -> DataFrame:
    """Final zone-hours whose ten sources are each null or zero."""
    reported = None
    nothing = F.lit(True)
    for s in SOURCES:
        term = F.col(s).isNotNull().cast("int")
        reported = term if reported is None else reported + term
        nothing = nothing & (F.col(s).isNull() | (F.col(s) == 0))
    rows = mix.where(F.col("datetime").isNotNull() & nothing)
    return rows.select(
        "zone",
        "datetime",
        (reported == 0).alias("all_null"),
        reported.cast("int").alias("reported_sources"),
    )


def generation_rank_daily(daily: DataFrame, names: ZoneNames | DataFrame) -> DataFrame:
    """Dense rank of zones by total daily generation, 1 being the largest."""
    names = names if isinstance(names, ZoneNames) else ZoneNames(names)
    ranked = daily.select(
        "date",
        "zone",
        "total_mwh",
        F.dense_rank().over(Window.partitionBy("date").orderBy(F.col("total_mwh").desc())).cast("int").alias("rank"),
    )
    return names.add_name(ranked, "zone", "zone_name")


def estimated_hours_daily(mix: DataFrame) -> DataFrame:
    """Per zone-day, final hours flagged estimated, measured or unflagged."""
    return dated(mix).groupBy("zone", "date").agg(
        F.count("*").alias("hours"),
        F.count_if(F.col("isEstimated")).alias("estimated_hours"),
        F.count_if(~F.col("isEstimated")).alias("measured_hours"),
        F.count_if(F.col("isEstimated").isNull()).alias("unflagged_hours"),
    )


def generation_quantiles_approx(mix: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly total generation per zone.

    ``percentile_approx`` keeps a mergeable sketch per zone, so the hot zone
    is combined map-side; rank error is at most n / accuracy.
    """
    hourly = mix.where(F.col("datetime").isNotNull()).withColumn("total", _total())
    q = hourly.groupBy("zone").agg(
        F.count("*").alias("hours"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("zone", "hours", F.col("q")[0].alias("p50_mw"), F.col("q")[1].alias("p90_mw"), F.col("q")[2].alias("p99_mw"))


def update_latency_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of minutes from the hour to its update.

    Every delivery counts (hour records before deduplication).
    """
    rows = records.where(F.col("datetime").isNotNull() & F.col("updatedAt").isNotNull())
    minutes = (F.unix_micros("updatedAt") - F.unix_micros("datetime")).cast("double") / F.lit(60_000_000.0)
    q = rows.withColumn("latency", minutes).groupBy("zone").agg(
        F.count("*").alias("records"),
        F.percentile_approx("latency", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select("zone", "records", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p95_minutes"))


def missing_hours_daily(mix: DataFrame) -> DataFrame:
    """Present and missing whole hours per zone and UTC day, gap days included.

    Each zone's calendar runs from the date of its first to that of its
    last datetime; the calendar is generated per zone from two numbers,
    then joined with the per-day counts.
    """
    rows = mix.where(F.col("datetime").isNotNull())
    present = (
        rows.where(is_whole_utc_hour("datetime"))
        .withColumn("date", utc_date("datetime"))
        .groupBy("zone", "date")
        .agg(F.count_distinct("datetime").alias("present_hours"))
    )
    spans = rows.groupBy("zone").agg(
        utc_date(F.min("datetime")).alias("first"), utc_date(F.max("datetime")).alias("last")
    )
    calendar = spans.select("zone", F.explode(F.sequence("first", "last")).alias("date")).alias("c")
    p = present.alias("p")
    on = F.col("c.zone").eqNullSafe(F.col("p.zone")) & (F.col("c.date") == F.col("p.date"))
    counts = calendar.join(p, on, "left").select("c.zone", "c.date", "present_hours")
    hours = F.coalesce(F.col("present_hours"), F.lit(0)).cast("bigint")
    return counts.select("zone", "date", hours.alias("present_hours"), (F.lit(24) - hours).alias("missing_hours"))


def coverage_gaps(mix: DataFrame) -> DataFrame:
    """Maximal runs of consecutive missing whole hours in each zone's series.

    Each present hour looks at the next present hour of its zone; a jump of
    more than one hour is a gap.  The window orders one row per zone-hour.
    """
    hours = (
        mix.where(F.col("datetime").isNotNull() & is_whole_utc_hour("datetime"))
        .select("zone", "datetime")
        .distinct()
    )
    w = Window.partitionBy("zone").orderBy("datetime")
    nxt = hours.withColumn("next", F.lead("datetime").over(w))
    step = F.expr("INTERVAL 1 HOUR")
    gaps = nxt.where(F.col("next") > F.col("datetime") + step)
    return gaps.select(
        "zone",
        (F.col("datetime") + step).alias("gap_start"),
        (F.col("next") - step).alias("gap_end"),
        ((F.unix_micros("next") - F.unix_micros("datetime")) / F.lit(MICROS_PER_HOUR) - 1).cast("bigint").alias("hours"),
    )


# Reference SQL (DuckDB) for the generation reports, built on the Silver reference SQL.

_SM = f"WITH sm AS (SELECT * FROM ({SILVER_MIX_SQL}) WHERE datetime IS NOT NULL)"


def _pct(part: str, total: str) -> str:
    return f"CASE WHEN {total} = 0 THEN NULL ELSE round_even({part} / {total} * 100 * 100, 0) / 100 END"


def _row_total(cols=SOURCES) -> str:
    return " + ".join(f'coalesce("{c}", 0)' for c in cols)


_SUMS = ", ".join(f'coalesce(sum("{s}"), 0) AS "{s}"' for s in SOURCES)
_SUM_ALL = " + ".join(f'"{s}"' for s in SOURCES)

MONTHLY_RELATIVE_MIX_SQL = f"""{_SM},
m AS (SELECT zone, CAST(date_trunc('month', datetime) AS DATE) AS month, {_SUMS} FROM sm GROUP BY 1, 2),
t AS (SELECT *, {_SUM_ALL} AS total_mwh FROM m)
SELECT zone, month, {", ".join(f'{_pct(chr(34) + s + chr(34), "total_mwh")} AS {s}_pct' for s in SOURCES)}, total_mwh FROM t"""

_DAILY_TOTALS_BODY = f"""d AS (
  SELECT zone, CAST(datetime AS DATE) AS date,
         {", ".join(f'coalesce(sum("{s}"), 0) AS {s}_mwh' for s in SOURCES)}, count(*) AS hours
  FROM sm GROUP BY 1, 2
), dt AS (
  SELECT zone, date, {", ".join(f"{s}_mwh" for s in SOURCES)},
         {" + ".join(f"{s}_mwh" for s in SOURCES)} AS total_mwh, hours FROM d
)"""

DAILY_GENERATION_TOTALS_SQL = f"""{_SM}, {_DAILY_TOTALS_BODY}
SELECT * FROM dt"""

DAILY_STORAGE_TOTALS_SQL = f"""{_SM}
SELECT zone, CAST(datetime AS DATE) AS date,
       coalesce(sum(hydro_storage_charge), 0) AS hydro_charge_mwh,
       coalesce(sum(hydro_storage_discharge), 0) AS hydro_discharge_mwh,
       coalesce(sum(battery_storage_charge), 0) AS battery_charge_mwh,
       coalesce(sum(battery_storage_discharge), 0) AS battery_discharge_mwh,
       count(*) FILTER (WHERE hydro_storage_charge IS NOT NULL OR hydro_storage_discharge IS NOT NULL
                        OR battery_storage_charge IS NOT NULL OR battery_storage_discharge IS NOT NULL)
         AS hours_with_storage
FROM sm GROUP BY 1, 2"""

RENEWABLE_SHARE_DAILY_SQL = f"""{_SM},
d AS (SELECT zone, CAST(datetime AS DATE) AS date, sum({_row_total(RENEWABLE_SOURCES)}) AS renewable_mwh,
             sum({_row_total()}) AS total_mwh FROM sm GROUP BY 1, 2)
SELECT zone, date, renewable_mwh, total_mwh, {_pct("renewable_mwh", "total_mwh")} AS renewable_pct FROM d"""

PEAK_GENERATION_HOUR_DAILY_SQL = f"""{_SM},
h AS (SELECT zone, datetime, CAST(datetime AS DATE) AS date, {_row_total()} AS total FROM sm),
r AS (SELECT *, row_number() OVER (PARTITION BY zone, date ORDER BY total DESC, datetime) AS rn,
             min(total) OVER (PARTITION BY zone, date) AS lo FROM h)
SELECT zone, date, datetime AS peak_datetime, total AS peak_total_mw, lo AS min_total_mw FROM r WHERE rn = 1"""

ROLLING_7DAY_GENERATION_SQL = f"""{_SM}, {_DAILY_TOTALS_BODY},
r AS (
  SELECT a.zone, a.date, sum(b.total_mwh) AS total_7d_mwh,
         sum({" + ".join(f"b.{s}_mwh" for s in RENEWABLE_SOURCES)}) AS renewable_7d_mwh, count(*) AS days_7d
  FROM dt a JOIN dt b ON a.zone IS NOT DISTINCT FROM b.zone AND b.date BETWEEN a.date - 6 AND a.date
  GROUP BY 1, 2
)
SELECT *, {_pct("renewable_7d_mwh", "total_7d_mwh")} AS renewable_7d_pct FROM r"""

SOURCE_RAMP_DAILY_SQL = f"""{_SM},
l AS (
  SELECT c.zone, CAST(c.datetime AS DATE) AS date,
         unnest([{", ".join(f"'{s}'" for s in SOURCES)}]) AS source,
         unnest([{", ".join(f'c."{s}" - p."{s}"' for s in SOURCES)}]) AS ramp
  FROM sm c JOIN sm p ON c.zone IS NOT DISTINCT FROM p.zone AND c.datetime = p.datetime + INTERVAL 1 HOUR
)
SELECT zone, date, source, max(ramp) AS max_rise_mw, min(ramp) AS max_fall_mw, count(*) AS ramps
FROM l WHERE ramp IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_MIX_LONG_SQL = f"""{_SM},
l AS (SELECT zone, datetime, isEstimated, unnest([{", ".join(f"'{s}'" for s in SOURCES)}]) AS source,
             unnest([{", ".join(f'"{s}"' for s in SOURCES)}]) AS mw FROM sm)
SELECT zone, datetime, source, mw, isEstimated AS is_estimated FROM l WHERE mw IS NOT NULL"""

DOMINANT_SOURCE_DAILY_SQL = f"""{_SM}, {_DAILY_TOTALS_BODY},
l AS (SELECT zone, date, total_mwh, unnest([{", ".join(f"'{s}'" for s in SOURCES)}]) AS source,
             unnest([{", ".join(f"{s}_mwh" for s in SOURCES)}]) AS mwh,
             unnest(range({len(SOURCES)})) AS i FROM dt WHERE total_mwh > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY zone, date ORDER BY mwh DESC, i) AS rn FROM l)
SELECT zone, date, source, mwh, {_pct("mwh", "total_mwh")} AS share_pct FROM r WHERE rn = 1"""

ZERO_GENERATION_HOURS_SQL = f"""{_SM}
SELECT zone, datetime, ({" + ".join(f'CAST("{s}" IS NOT NULL AS INTEGER)' for s in SOURCES)}) = 0 AS all_null,
       CAST({" + ".join(f'CAST("{s}" IS NOT NULL AS INTEGER)' for s in SOURCES)} AS INTEGER) AS reported_sources
FROM sm WHERE {" AND ".join(f'coalesce("{s}", 0) = 0' for s in SOURCES)}"""

GENERATION_RANK_DAILY_SQL = f"""{_SM}, {_DAILY_TOTALS_BODY}, dim AS ({ZONE_DIMENSION_SQL})
SELECT dt.date, dt.zone, dt.total_mwh,
       CAST(dense_rank() OVER (PARTITION BY dt.date ORDER BY dt.total_mwh DESC) AS INTEGER) AS rank,
       dim.zoneName AS zone_name
FROM dt LEFT JOIN dim ON dim.zone = dt.zone"""

ESTIMATED_HOURS_DAILY_SQL = f"""{_SM}
SELECT zone, CAST(datetime AS DATE) AS date, count(*) AS hours,
       count(*) FILTER (WHERE isEstimated) AS estimated_hours,
       count(*) FILTER (WHERE NOT isEstimated) AS measured_hours,
       count(*) FILTER (WHERE isEstimated IS NULL) AS unflagged_hours
FROM sm GROUP BY 1, 2"""

MISSING_HOURS_DAILY_SQL = f"""{_SM},
s AS (SELECT zone, CAST(min(datetime) AS DATE) AS lo, CAST(max(datetime) AS DATE) AS hi FROM sm GROUP BY 1),
c AS (SELECT zone, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
p AS (SELECT zone, CAST(datetime AS DATE) AS date, count(DISTINCT datetime) AS n FROM sm
      WHERE date_trunc('hour', datetime) = datetime GROUP BY 1, 2)
SELECT c.zone, c.date, coalesce(p.n, 0) AS present_hours, 24 - coalesce(p.n, 0) AS missing_hours
FROM c LEFT JOIN p ON c.zone IS NOT DISTINCT FROM p.zone AND c.date = p.date"""

COVERAGE_GAPS_SQL = f"""{_SM},
h AS (SELECT DISTINCT zone, datetime FROM sm WHERE date_trunc('hour', datetime) = datetime),
n AS (SELECT *, lead(datetime) OVER (PARTITION BY zone ORDER BY datetime) AS nxt FROM h)
SELECT zone, datetime + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', datetime, nxt) - 1 AS BIGINT) AS hours
FROM n WHERE nxt > datetime + INTERVAL 1 HOUR"""
