"""Imported power traced back to where it was generated: consumed mix, carbon intensity and emissions.

For each hour the zones with a Silver mix row form a network.  A zone's
consumed mix blends its own generation with the consumed mix of the zones
it imports from, weighted by the imported power:

    c(z,s) * (P(z) + sum_y f(y,z)) = p(z,s) + sum_y f(y,z) * c(y,s)

where p(z,s) is z's generation from source s, P(z) its total and f(y,z)
the power z imports from y.  This is one linear system per hour, solved
exactly.  Zones that only pass power around among themselves, with no
generation behind it, have no unique solution; nor have those that import
from them.  Hours are independent and are solved in batches of one UTC day.
A group holds one row for each zone-hour and import edge of its day, however
long the history is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.measures import zero_if_null
from gridlake.functions.time import utc_date
from gridlake.schemas import SOURCES

RESULTS = {
    **{f"{s}_consumed_pct": "share of source in what the zone consumes; null without power" for s in SOURCES},
    "production_gco2eq_per_kwh": "emissions of the zone's own generation",
    "consumption_gco2eq_per_kwh": "emissions of what it consumes; null without a unique solution",
    "produced_t": "tonnes emitted by its generation",
    "imported_t": "tonnes behind its imports",
    "exported_t": "tonnes behind what others import from it",
}
#: Entries of the linear systems that are solved at a time.
BATCH = 1 << 21


def _zone_key(zone: str) -> Column:
    """Text that is never null and differs for a null zone and every code."""
    return F.coalesce(F.concat(F.lit("="), zone), F.lit(""))


def traced(mix: DataFrame, flows: DataFrame, factors: dict[str, float] | None = None) -> DataFrame:
    """All of ``RESULTS`` for every Silver mix row with a datetime; a null zone counts as one zone.

    ``factors`` gives grams of CO2 equivalent per kWh by source; sources
    without one are left out of the means.  Hours travel as whole microseconds,
    which no session time zone can shift or merge.  The solver is defined
    inside this function so that it travels with the plan to the Python workers.
    """
    hour = [utc_date("datetime").alias("date"), F.unix_micros("datetime").alias("micros"), _zone_key("zone").alias("key")]
    nodes = mix.where(F.col("datetime").isNotNull()).select(*hour, "zone", *[zero_if_null(s).alias(s) for s in SOURCES])
    edges = flows.where((F.col("direction") == "import") & F.col("datetime").isNotNull()).select(*hour, _zone_key("flow_zone").alias("origin"), "power_mw")
    sources, columns, batch = list(SOURCES), list(RESULTS), BATCH
    grams = np.array([(factors or {}).get(s, np.nan) for s in sources], dtype=float)

    def spread(links: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Zones that ``start`` reaches along imports, itself included."""
        while True:
            reached = start | ((links @ start[..., None].astype(float))[..., 0] > 0)
            if (reached == start).all():
                return start
            start = reached

    def intensity(weights: np.ndarray) -> np.ndarray:
        known = ~np.isnan(grams)
        total = weights[..., known].sum(-1)
        return np.where(total != 0, weights[..., known] @ grams[known] / np.where(total != 0, total, 1), np.nan)

    def solve(produced: np.ndarray, present: np.ndarray, flow: np.ndarray) -> np.ndarray:
        """Results by hour and zone; ``flow[h, z, y]`` is what z imports from y in hour h."""
        total = produced.sum(-1) + flow.sum(-1)
        links = (flow > 0).astype(float)
        fed = spread(links, produced.sum(-1) > 0)
        unique = ~spread(links, present & ~fed)
        # Zones without generation behind them get an identity row, and so drop out of the hour's system.
        live = fed & (total > 0)
        system = np.where(live[..., None], -flow, 0.0)
        diagonal = np.arange(flow.shape[1])
        system[:, diagonal, diagonal] += np.where(live, total, 1.0)
        consumed = np.linalg.solve(system, np.where(live[..., None], produced, 0.0))
        own, used = intensity(produced), np.where(unique, intensity(consumed), np.nan)
        known = np.nan_to_num(used)
        tonnes = [produced.sum(-1) * np.nan_to_num(own), (flow @ known[..., None])[..., 0], flow.sum(1) * known]
        shares = np.where((total > 0)[..., None], consumed * 100.0, np.nan)
        return np.concatenate([shares, np.stack([own, used, *(t / 1000.0 for t in tonnes)], -1)], -1)

    def solve_day(nodes: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        hours, at = np.unique(nodes["micros"], return_inverse=True)
        zones, place = np.unique(nodes["key"].to_numpy(dtype=str), return_inverse=True)
        found = np.empty((len(nodes), len(columns)))
        edges = edges[edges["micros"].isin(hours) & edges["key"].isin(zones) & edges["origin"].isin(zones)]
        when = np.searchsorted(hours, edges["micros"].to_numpy())
        to, origin = (np.searchsorted(zones, edges[c].to_numpy(dtype=str)) for c in ("key", "origin"))
        power = edges["power_mw"].to_numpy(dtype=float)
        step = max(1, batch // max(1, len(zones) ** 2))
        for low in range(0, len(hours), step):
            rows, part = np.flatnonzero((at >= low) & (at < low + step)), (when >= low) & (when < low + step)
            size = min(step, len(hours) - low), len(zones)
            produced, present, flow = np.zeros((*size, len(sources))), np.zeros(size, bool), np.zeros((*size, len(zones)))
            produced[at[rows] - low, place[rows]] = nodes[sources].to_numpy(dtype=float)[rows]
            present[at[rows] - low, place[rows]] = True
            np.add.at(flow, (when[part] - low, to[part], origin[part]), power[part])
            # Only imports between two participating zones of the hour count.
            flow *= present[:, :, None] & present[:, None, :]
            found[rows] = solve(produced, present, flow)[at[rows] - low, place[rows]]
        out = pd.DataFrame(found, columns=columns)
        out.insert(0, "micros", nodes["micros"].to_numpy())
        out.insert(0, "zone", nodes["zone"].to_numpy())
        return out

    schema = "zone string, micros bigint, " + ", ".join(f"{c} double" for c in columns)
    solved = nodes.groupBy("date").cogroup(edges.groupBy("date")).applyInPandas(solve_day, schema)
    return solved.select("zone", F.timestamp_micros("micros").alias("datetime"), *columns)


def consumption_mix_tracing(mix: DataFrame, flows: DataFrame) -> DataFrame:
    """Hourly consumed source mix per zone with any power, in percent (see module docstring)."""
    shares = [f"{s}_consumed_pct" for s in SOURCES]
    return traced(mix, flows).where(F.col(shares[0]).isNotNull()).select("zone", "datetime", *shares)


def emission_factors(factors: DataFrame) -> dict[str, float]:
    """Emission factors by source: at most one number for each known source."""
    known = factors.where(F.col("source").isin(*SOURCES) & F.col("gco2eq_per_kwh").isNotNull())
    return dict(known.groupBy("source").agg(F.max("gco2eq_per_kwh")).collect())


def carbon_intensity_hourly(mix: DataFrame, flows: DataFrame, factors: DataFrame) -> DataFrame:
    """Grams of CO2 equivalent per kWh that each zone produces and consumes, per hour."""
    return traced(mix, flows, emission_factors(factors)).select("zone", "datetime", "production_gco2eq_per_kwh", "consumption_gco2eq_per_kwh")


def emissions_ledger_daily(mix: DataFrame, flows: DataFrame, factors: DataFrame) -> DataFrame:
    """Tonnes of CO2 equivalent produced, imported, exported and consumed per zone and UTC day.

    What one zone imports another exports, so both columns have equal sums over all zones.
    """
    tonnes = ["produced_t", "imported_t", "exported_t"]
    hours = traced(mix, flows, emission_factors(factors)).withColumn("date", utc_date("datetime"))
    days = hours.groupBy("zone", "date").agg(*(F.sum(c).alias(c) for c in tonnes))
    return days.withColumn("consumed_t", F.col("produced_t") + F.col("imported_t") - F.col("exported_t"))
