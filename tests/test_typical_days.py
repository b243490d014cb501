"""Representative days: a good choice of real days, whatever the days look like."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake import jobs
from gridlake.plans.typical_days import representative_days
from gridlake.schemas import SOURCES


def _check(series, found, k):
    """No exchange of one chosen day for another lowers a zone's sum of distances by more than 0.1 percent."""
    series = series.assign(zone=series["zone"].fillna("none"), date=series["datetime"].dt.date)
    found = found.assign(zone=found["zone"].fillna("none"))
    for zone, rows in series.groupby("zone"):
        days = {date: own.sort_values("datetime")[list(SOURCES)].fillna(0).to_numpy(float).ravel() for date, own in rows.groupby("date") if len(own) == 24}
        got = found[found["zone"] == zone].set_index("date")
        assert set(got.index) == set(days)
        if not days:
            continue
        names, away = list(days), np.stack([[np.linalg.norm(a - b) for b in days.values()] for a in days.values()])
        chosen = sorted({names.index(d) for d in got["typical_date"]})
        assert len(chosen) == min(k, len(names)) and all(got["typical_date"][names[i]] == names[i] for i in chosen)
        assert np.allclose(got["distance_mw"][names], away[chosen].min(0))
        total = away[chosen].min(0).sum()
        for i in chosen:
            rest = away[[c for c in chosen if c != i]].min(0, initial=np.inf)
            assert np.minimum(away, rest).sum(1).min() >= total * 0.999 - 1e-9


@pytest.mark.parametrize("k", [1, 3])
def test_choice_of_days_on_odd_tables(spark, data_root, k):
    odd = f"{data_root}/odd"
    _check(jobs.gap_filled_mix(spark, odd).toPandas(), jobs.representative_days(spark, odd, k).toPandas(), k)


def test_few_equal_and_incomplete_days(spark):
    # Made-up hours: four equal days and one that ends early.
    hours = [(z, dt.datetime(2027, 5, 1) + dt.timedelta(hours=h)) for z in ("KV", None) for h in range(4 * 24 + 9)]
    series = spark.createDataFrame(hours, "zone string, datetime timestamp").select("*", *(F.lit(5.0 if s == "oil" else None).cast("double").alias(s) for s in SOURCES))
    for k in (2, 8):
        _check(series.toPandas(), representative_days(series, k).toPandas(), k)
