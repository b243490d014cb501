"""Point-in-time Silver, Gold date refresh and appended runs against reference SQL."""

import datetime as dt

import pytest

from gridlake import jobs


def test_dual_format_write_agrees(spark, sf001, scratch):
    report = jobs.dual_format_write(spark, sf001, out_root=scratch).toPandas()
    per = report.pivot_table(index=["year", "month", "day"], columns="format", values="rows")
    assert (per["parquet"] == per["table"]).all()
    assert per["parquet"].sum() == jobs.silver_flows(spark, sf001).count()
