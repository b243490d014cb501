"""Consumption tracing and the next-day forecast against brute-force versions."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridlake import jobs
from gridlake.plans import forecast, tracing
from gridlake.schemas import SOURCES


def _fixed_point(p, imports, iters=2000):
    """Brute force: iterate c = (p + sum_y f(y,z) c(y)) / D until it settles."""
    zones = list(p)
    c = {z: np.zeros(len(SOURCES)) for z in zones}
    for _ in range(iters):
        new = {}
        for z in zones:
            inflow = sum(f for y, f in imports.get(z, []))
            d = p[z].sum() + inflow
            if d <= 0:
                new[z] = np.zeros(len(SOURCES))
                continue
            new[z] = (p[z] + sum(f * c[y] for y, f in imports.get(z, []))) / d
        delta = max(np.abs(new[z] - c[z]).max() for z in zones)
        c = new
        if delta < 1e-12:
            break
    return c


def test_consumption_tracing_matches_fixed_point(spark, sf0001):
    got = jobs.consumption_mix_tracing(spark, sf0001).toPandas()
    mix = jobs.silver_mix(spark, sf0001).toPandas()
    flows = jobs.silver_flows(spark, sf0001).toPandas()
    mix, flows, got = (x.assign(zone=x["zone"].fillna("no code")) for x in (mix[mix["datetime"].notna()], flows, got))
    hours = sorted(mix["datetime"].unique())
    checked = 0
    for h in hours:
        m = mix[mix["datetime"] == h]
        p = {r.zone: np.nan_to_num(np.array([getattr(r, s) for s in SOURCES], dtype=float)) for r in m.itertuples()}
        f = flows[(flows["datetime"] == h) & (flows["direction"] == "import")]
        imports = {}
        for r in f.itertuples():
            if r.zone in p and r.flow_zone in p:
                imports.setdefault(r.zone, []).append((r.flow_zone, r.power_mw))
        expect = _fixed_point(p, imports)
        rows = got[got["datetime"] == h].set_index("zone")
        for z, c in expect.items():
            d = p[z].sum() + sum(v for _, v in imports.get(z, []))
            if d <= 0:
                assert z not in rows.index
                continue
            actual = rows.loc[z, [f"{s}_consumed_pct" for s in SOURCES]].to_numpy(dtype=float)
            assert np.allclose(actual, 100 * c, atol=0.01), (h, z)
            checked += 1
    assert checked > 0


def test_forecast_matches_brute_force(spark, sf0001):
    got = jobs.generation_forecast(spark, sf0001).toPandas()
    mix = jobs.silver_mix(spark, sf0001).toPandas()
    mix = mix[mix["datetime"].notna()].copy()
    mix["date"] = mix["datetime"].dt.floor("D")
    rows = []
    for zone, g in mix.groupby("zone"):
        last = g["date"].max()
        weight = 0.5 ** ((last - g["date"]).dt.days / 3)
        for s in SOURCES:
            vals = g[["datetime", s]].assign(weight=weight).dropna()
            for hour, hv in vals.groupby(vals["datetime"].dt.hour):
                rows.append((zone, last + pd.Timedelta(days=1, hours=int(hour)), s, np.average(hv[s], weights=hv["weight"]), len(hv)))
    expect = pd.DataFrame(rows, columns=["zone", "datetime", "source", "forecast_mw", "basis_hours"])
    key = ["zone", "datetime", "source"]
    m = got.merge(expect, on=key, suffixes=("", "_x"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert np.allclose(m["forecast_mw"], m["forecast_mw_x"])
    assert (m["basis_hours"] == m["basis_hours_x"]).all()


def test_forecast_keeps_silent_sources_and_ignores_the_session_zone(spark):
    # Made-up generation: coal reports on the first day only.
    hours = [(f"2026-03-{d:02d}T05:00:00Z", 40.0 if d == 1 else None, float(d)) for d in range(1, 31)]
    rows = spark.createDataFrame(hours, "t string, coal double, wind double")
    results = {}
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            others = [F.lit(None).cast("double").alias(s) for s in SOURCES if s not in ("coal", "wind")]
            mix = rows.select(F.lit("KV").alias("zone"), F.to_timestamp("t").alias("datetime"), "coal", "wind", *others)
            out = forecast.generation_forecast(mix)
            results[zone] = {tuple(r) for r in out.select("source", F.unix_seconds("datetime"), F.round("forecast_mw", 6)).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results["UTC"] == results["Asia/Tokyo"]
    assert {(s, t) for s, t, _ in results["UTC"]} == {("coal", 1774933200), ("wind", 1774933200)}
    assert ("coal", 1774933200, 40.0) in results["UTC"]


def _mix_rows(spark, rows):
    """Silver mix rows (zone, time text, coal, wind); other columns are null. All values are made up."""
    others = [F.lit(None).cast("double").alias(s) for s in SOURCES if s not in ("coal", "wind")]
    frame = spark.createDataFrame(rows, "zone string, t string, coal double, wind double")
    return frame.select("zone", F.to_timestamp("t").alias("datetime"), "coal", "wind", *others)


def test_forecast_survives_old_and_distant_data(spark):
    rows = [("KV", "2015-03-01T05:00:00Z", 40.0, 1.0), ("KV", "2034-03-01T05:00:00Z", None, 2.0), ("KV", "2034-03-02T05:00:00Z", None, 4.0)]
    got = {r.source: r.forecast_mw for r in forecast.generation_forecast(_mix_rows(spark, rows)).collect()}
    assert got["coal"] == 40.0 and 2.0 < got["wind"] < 4.0


def test_backtest_matches_forecasts_made_day_by_day(spark):
    rng = np.random.default_rng(4)
    days = [d for d in range(1700) if d % 11 and not 900 < d < 1300]
    start = pd.Timestamp("2020-01-01T05:00:00Z")
    rows = [(zone, (start + pd.Timedelta(days=d)).isoformat(), float(rng.integers(1, 90)) if d % 7 else None, float(rng.integers(0, 9))) for zone in ("KV", None) for d in days]
    got = forecast.daily_forecasts(_mix_rows(spark, rows)).toPandas()
    origin = pd.Timestamp("1970-01-01T00:00:00Z")
    values = {(z, (pd.Timestamp(t) - origin).days): {"coal": c, "wind": w} for z, t, c, w in rows}
    expected = 0
    for (zone, day), now in values.items():
        for source in ("coal", "wind"):
            if now[source] is None or values.get((zone, day - 1), {}).get(source) is None:
                continue
            expected += 1
            if expected % 97 == 0:
                past = [(v[source], 0.5 ** ((day - d) / 3)) for (z, d), v in values.items() if z == zone and d < day and v[source] is not None]
                row = got[(got["zone"].isna() if zone is None else got["zone"] == zone) & (got["day"] == day) & (got["source"] == source)]
                assert np.isclose(row["forecast_mw"].item(), np.average([p[0] for p in past], weights=[p[1] for p in past]))
    assert expected == len(got)


def test_backtest_beats_repeating_the_day_before(spark, sf0001):
    got = jobs.forecast_backtest(spark, sf0001).toPandas()
    assert (got["hours"] * got["forecast_mae_mw"]).sum() <= (got["hours"] * got["naive_mae_mw"]).sum()


def test_carbon_intensity_of_closed_cycles_and_their_customers_is_open(spark):
    """Made-up network: P produces; A and B pass power around; C buys from both sides; D buys from P; N has no code."""
    t = "2026-05-01T00:00:00Z"
    mix = _mix_rows(spark, [("P", t, 30.0, 10.0), ("A", t, None, None), ("B", t, 0.0, None), ("C", t, 5.0, 0.0), ("D", t, None, 20.0), (None, t, 0.0, 0.0), ("E", t, 0.0, 0.0)])
    edges = [("A", "B", 5.0), ("B", "A", 5.0), ("C", "A", 5.0), ("C", "P", 5.0), ("D", "P", 20.0), (None, "D", 10.0), ("D", "elsewhere", 99.0)]
    flows = spark.createDataFrame([(z, t, "import", y, f) for z, y, f in edges], "zone string, t string, direction string, flow_zone string, power_mw double")
    flows = flows.withColumn("datetime", F.to_timestamp("t"))
    factors = spark.createDataFrame([("coal", 800.0), ("wind", 0.0), ("Wind", 99.0)], "source string, gco2eq_per_kwh double")
    got = {r.zone: (r[2], r[3]) for r in tracing.carbon_intensity_hourly(mix, flows, factors).collect()}
    assert got == {"P": (600.0, 600.0), "A": (None, None), "B": (None, None), "C": (800.0, None), "D": (0.0, 300.0), None: (None, 300.0), "E": (None, None)}
    ledger = {r.zone: tuple(r[2:]) for r in tracing.emissions_ledger_daily(mix, flows, factors).collect()}
    assert ledger["P"] == (24.0, 0.0, 15.0, 9.0) and ledger["D"] == (0.0, 12.0, 3.0, 9.0) and ledger[None] == (0.0, 3.0, 0.0, 3.0)


def test_emissions_add_up_over_all_zones(spark, data_root):
    for folder in ("sf0.001", "odd"):
        ledger = jobs.emissions_ledger_daily(spark, f"{data_root}/{folder}").toPandas()
        days = ledger.groupby("date")[["produced_t", "imported_t", "exported_t", "consumed_t"]].sum()
        assert len(days) and np.allclose(days["imported_t"], days["exported_t"]) and np.allclose(days["produced_t"], days["consumed_t"])
