"""Properties of the results and shapes of the physical plans."""

import re

import pandas as pd
from pyspark.sql import functions as F

from gridlake import jobs
from gridlake.plans import silver
from gridlake.schemas import SOURCES
from gridlake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    docs = tables.read_table(spark, sf0001, "flow_docs")
    key = ["zone", "datetime", "direction", "flow_zone"]
    a = _sorted(silver.silver_flows(docs), key)
    b = _sorted(silver.silver_flows(docs.repartition(7, F.rand(3))), key)
    pd.testing.assert_frame_equal(a, b)
    mdocs = tables.read_table(spark, sf0001, "mix_docs")
    a = _sorted(silver.silver_mix(mdocs), ["zone", "datetime"])
    b = _sorted(silver.silver_mix(mdocs.repartition(5, F.rand(11)).orderBy(F.rand(5))), ["zone", "datetime"])
    pd.testing.assert_frame_equal(a, b)


def test_shares_add_up_to_100(spark, sf001):
    rows = jobs.daily_relative_mix(spark, sf001).toPandas()
    pct = rows[[f"{s}_pct" for s in SOURCES]]
    full = pct.notna().all(axis=1)
    assert full.any()
    assert ((pct[full].sum(axis=1) - 100).abs() <= 0.05 + 1e-9).all()
    assert pct[~full].isna().all(axis=1).all()


def test_gold_energy_equals_silver_sum(spark, sf001):
    flows = jobs.silver_flows(spark, sf001)
    for direction, measure in (("import", "imports_mwh"), ("export", "exports_mwh")):
        silver_sum = flows.where(F.col("direction") == direction).agg(F.sum("power_mw")).first()[0]
        job = jobs.daily_imports if direction == "import" else jobs.daily_exports
        gold_sum = job(spark, sf001).agg(F.sum(measure)).first()[0]
        assert abs(silver_sum - gold_sum) <= 1e-6 * abs(silver_sum)


def test_plans_broadcast_lookups_and_stay_in_the_jvm(spark, sf001):
    plan = _plan(jobs.daily_imports(spark, sf001))
    assert len(re.findall(r"BroadcastHashJoin .*LeftOuter", plan)) == 2
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "WindowGroupLimit" in plan


def test_dedup_shuffles_once_on_the_key(spark, sf001):
    docs = tables.read_table(spark, sf001, "mix_docs")
    plan = _plan(silver.silver_mix(docs))
    assert plan.count("Exchange hashpartitioning") == 1
