"""Next-day hourly generation forecast per zone and source, and how well it would have done.

The forecast for an hour is the weighted mean of that source at the same UTC
hour on all earlier days of the zone.  Recent days weigh most: a day counts half
as much as one ``half_life_days`` later.  It is a baseline that planners compare
better models against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.time import MICROS_PER_DAY
from gridlake.schemas import SOURCES

# After so many half-lives a value is too light to change a sum of doubles.
_MEMORY = 60


def _by_time_of_day(mix: DataFrame) -> DataFrame:
    micros = F.unix_micros("datetime")
    day, time = F.floor(micros / F.lit(MICROS_PER_DAY)), F.pmod(micros, F.lit(MICROS_PER_DAY))
    return mix.where(F.col("datetime").isNotNull()).select("zone", day.alias("day"), time.alias("time"), *SOURCES)


def _weight(days: Column, half_life_days: float) -> Column:
    return F.pow(F.lit(2.0), days / F.lit(half_life_days))


def generation_forecast(mix: DataFrame, half_life_days: float = 3.0) -> DataFrame:
    """Forecast rows (zone, datetime, source, forecast_mw, basis_hours) for the day after the zone's last.

    ``basis_hours`` counts the non-null observations averaged.  A source never
    reported at an hour gets no row for it; one that fell silent keeps the
    forecast of its last values, however long ago they were.
    """
    rows = _by_time_of_day(mix).withColumn("time", F.col("time") - F.pmod("time", F.lit(MICROS_PER_DAY // 24)))
    # Each source's days count back from its own last one, so the newest value always weighs 1.
    series = Window.partitionBy("zone", "time")
    last = [F.max(F.when(F.col(s).isNotNull(), F.col("day"))).over(series).alias(f"{s}_last") for s in SOURCES]
    rows = rows.select("*", *last)

    def mean(s: str) -> Column:
        weight = F.when(F.col(s).isNotNull(), _weight(F.col("day") - F.col(f"{s}_last"), half_life_days))
        return F.struct(F.lit(s).alias("source"), (F.sum(F.col(s) * weight) / F.sum(weight)).alias("forecast_mw"), F.count(s).alias("basis_hours"))

    profile = rows.groupBy("zone", "time").agg(F.max("day").alias("last"), F.array(*map(mean, SOURCES)).alias("sources"))
    profile = profile.withColumn("next", F.max("last").over(Window.partitionBy("zone")) + 1)
    when = F.timestamp_micros((F.col("next") * MICROS_PER_DAY + F.col("time")).cast("long"))
    found = profile.select("zone", when.alias("datetime"), F.inline("sources")).where(F.col("basis_hours") > 0)
    return found.select("zone", "datetime", "source", "forecast_mw", "basis_hours")


def daily_forecasts(mix: DataFrame, half_life_days: float = 3.0) -> DataFrame:
    """The forecast for every hour from earlier days only, beside its value and that of the day before.

    One row per (zone, day, time, source) with a value on both days.  All days
    are forecast in one pass over running sums.  Weights are relative to the
    start of a span of days; the end of each span is repeated at the start of
    the next, so that weights stay within range over any length of history.
    """
    memory = int(_MEMORY * half_life_days) + 1
    span = 8 * memory
    rows = _by_time_of_day(mix).withColumn("span", F.floor(F.col("day") / span))
    again = rows.where(F.pmod("day", F.lit(span)) >= span - memory).withColumn("span", F.col("span") + 1)
    rows = rows.unionByName(again).withColumn("weight", _weight(F.col("day") - F.col("span") * span, half_life_days))
    days = Window.partitionBy("zone", "time", "span").orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    # One value a day: the row before is the day before, or there is none.
    day_before = F.lag("day").over(days) == F.col("day") - 1
    forecasts = [
        F.struct(
            F.lit(s).alias("source"),
            F.col(s).alias("mw"),
            F.when(day_before, F.lag(s).over(days)).alias("day_before_mw"),
            F.try_divide(F.sum(F.col(s) * F.col("weight")).over(earlier), F.sum(F.when(F.col(s).isNotNull(), F.col("weight"))).over(earlier)).alias("forecast_mw"),
        )
        for s in SOURCES
    ]
    found = rows.select("zone", "day", "time", "span", F.array(*forecasts).alias("sources")).where(F.floor(F.col("day") / span) == F.col("span"))
    return found.select("zone", "day", "time", F.inline("sources")).where(F.col("mw").isNotNull() & F.col("day_before_mw").isNotNull())


def forecast_backtest(mix: DataFrame, half_life_days: float = 3.0) -> DataFrame:
    """Mean error of the forecast over all past days, per zone and source, beside that of repeating the day before."""
    return daily_forecasts(mix, half_life_days).groupBy("zone", "source").agg(
        F.count("*").alias("hours"),
        F.avg("mw").alias("actual_mean_mw"),
        F.avg(F.abs(F.col("mw") - F.col("day_before_mw"))).alias("naive_mae_mw"),
        F.avg(F.abs(F.col("mw") - F.col("forecast_mw"))).alias("forecast_mae_mw"),
    )
