"""Representative days: a few real days per zone that stand for all of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.measures import zero_if_null
from gridlake.functions.time import utc_date
from gridlake.schemas import SOURCES

HOURS = 24


def representative_days(series: DataFrame, k: int = 8) -> DataFrame:
    """Choose ``k`` days of each zone so that all its days are near a chosen one.

    Takes a gap-filled series. Days without 24 hours are left out. Two days are as
    far apart as their hourly values of all sources (nulls as 0). The choice starts
    greedily, and days are exchanged as long as that lowers the sum of distances
    noticeably. A task holds one zone: a row of 240 numbers a day. The search is
    defined inside this function so that it travels with the plan.
    """
    hour = F.struct("datetime", F.array(*map(zero_if_null, SOURCES)).alias("mw"))
    days = series.groupBy("zone", utc_date("datetime").alias("date")).agg(F.array_sort(F.collect_list(hour)).alias("hours"))
    days = days.where(F.size("hours") == HOURS).select("zone", F.unix_date("date").alias("day"), F.flatten("hours.mw").alias("mw"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        profile = np.stack(rows["mw"].to_numpy())
        away = np.stack([np.sqrt(((profile - own) ** 2).sum(1)) for own in profile])
        chosen: list[int] = []
        near = np.full(len(rows), np.inf)
        while len(chosen) < min(k, len(rows)):
            total = np.minimum(near, away).sum(1)
            total[chosen] = np.inf
            chosen.append(int(total.argmin()))
            near = np.minimum(near, away[chosen[-1]])
        while len(chosen) < len(rows):
            order = np.sort(away[chosen], 0)
            nearest, second = order[0], order[1] if len(chosen) > 1 else np.full(len(rows), np.inf)
            own = away[chosen].argmin(0)
            # What the sum becomes when a candidate joins, and then when chosen day i leaves.
            joined = np.minimum(away, nearest)
            left = np.minimum(away, second)
            totals = np.stack([joined.sum(1) + (left - joined)[:, own == i].sum(1) for i in range(len(chosen))])
            totals[:, chosen] = np.inf
            out, new = np.unravel_index(totals.argmin(), totals.shape)
            if totals[out, new] >= nearest.sum() * 0.9999:
                break
            chosen[out] = int(new)
        typical = np.array(chosen)[away[chosen].argmin(0)]
        typical[chosen] = chosen
        day = rows["day"].to_numpy()
        return pd.DataFrame({"zone": rows["zone"], "day": day, "typical": day[typical], "distance_mw": away[np.arange(len(rows)), typical]})

    found = days.groupBy("zone").applyInPandas(choose, "zone string, day int, typical int, distance_mw double")
    return found.select("zone", F.date_from_unix_date("day").alias("date"), F.date_from_unix_date("typical").alias("typical_date"), "distance_mw")
