"""Flow, generation and revision reports checked against reference SQL."""

import pytest
from pyspark.sql import functions as F

from gridlake import jobs
from gridlake.plans import lineage as ln

from oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lineage_names_the_files_behind_gold(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    hours = F.transform("reference_datetimes", lambda t: F.unix_seconds(t).cast("string"))
    got = jobs.gold_lineage(spark, d).withColumn("reference_datetimes", F.array_join(hours, ","))
    sql = f"SELECT * REPLACE (array_to_string(list_transform(reference_datetimes, lambda t: CAST(epoch(t) AS BIGINT)), ',') AS reference_datetimes) FROM ({ln.GOLD_LINEAGE_SQL})"
    check_against_sql(got, d, sql, ["dataset", "zone", "date", "file_path"])


def _rank_ok(values, q, estimate, tol=0.01):
    import numpy as np

    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    eps = 1e-6 * max(1.0, abs(estimate))
    lo = np.searchsorted(v, estimate - eps, side="left") + 1
    hi = np.searchsorted(v, estimate + eps, side="right")
    target = q * n
    return hi >= lo and (lo - tol * n <= target + 1e-9) and (hi + tol * n >= target - 1e-9)


def test_generation_quantiles_rank_error(spark, sf001):
    got = jobs.generation_quantiles_approx(spark, sf001).toPandas()
    sm = jobs.silver_mix(spark, sf001).toPandas()
    sm = sm[sm["datetime"].notna()]
    from gridlake.schemas import SOURCES

    sm["total"] = sm[list(SOURCES)].fillna(0).sum(axis=1)
    for _, row in got.iterrows():
        vals = sm.loc[sm["zone"] == row["zone"], "total"]
        assert row["hours"] == len(vals)
        for q, c in ((0.5, "p50_mw"), (0.9, "p90_mw"), (0.99, "p99_mw")):
            assert _rank_ok(vals, q, row[c]), (row["zone"], c)


def test_update_latency_rank_error(spark, sf001):
    got = jobs.update_latency_quantiles(spark, sf001).toPandas()
    rec = jobs.mix_hour_records(spark, sf001).toPandas()
    rec = rec[rec["datetime"].notna() & rec["updatedAt"].notna()]
    rec["lat"] = (rec["updatedAt"] - rec["datetime"]).dt.total_seconds() / 60.0
    for _, row in got.iterrows():
        vals = rec.loc[rec["zone"] == row["zone"], "lat"]
        assert row["records"] == len(vals)
        assert _rank_ok(vals, 0.5, row["p50_minutes"])
        assert _rank_ok(vals, 0.95, row["p95_minutes"])
