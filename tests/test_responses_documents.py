"""Response triage, response reports and document checks against reference SQL."""

import json

import pandas as pd
import pytest

from gridlake import jobs
from gridlake.sources import responses

from oracle import duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failed_fetches_list_the_hours_that_nobody_delivered(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = jobs.failed_fetch_recovery(spark, d).toPandas().set_index("response_id")
    log = duck(d).sql(f"SELECT DISTINCT r.* EXCLUDE (reason), t.reason, t.accepted FROM (SELECT response_id, signal, zone, epoch(requested_at) AS at, body, NULL AS reason FROM api_responses) r JOIN ({responses.RESPONSE_TRIAGE_SQL}) t USING (response_id)").df()
    delivered = {("electricity_mix", r.zone, r.datetime) for r in jobs.silver_mix(spark, d).toPandas().itertuples()}
    delivered |= {("electricity_flows", r.zone, r.datetime) for r in jobs.silver_flows(spark, d).toPandas().itertuples()}
    for r in log[log["accepted"]].itertuples():
        body = json.loads(r.body.lstrip("\ufeff"))
        for hour in body["history"]:
            sides = [v for side in ("import", "export") for v in (hour.get(side) or {}).values() if v is not None]
            if r.signal == "electricity_mix" or sides:
                delivered.add((r.signal, body.get("zone") or r.zone, pd.Timestamp(hour["datetime"]).tz_localize(None) if pd.Timestamp(hour["datetime"]).tz is None else pd.Timestamp(hour["datetime"]).tz_convert(None)))
    failed = log[~log["accepted"]]
    assert set(failed["response_id"]) == set(got.index) and len(got) == len(failed)
    for r in failed.itertuples():
        last = pd.Timestamp(r.at, unit="s").floor("h")
        missing = [t for t in pd.date_range(last - pd.Timedelta(hours=23), last, freq="h") if (r.signal, r.zone, t) not in delivered]
        row = got.loc[r.response_id]
        assert row["missing_hours"] == len(missing) and row["reason"] == r.reason
        assert (row["refetch_from"], row["refetch_to"]) == (missing[0], missing[-1]) if missing else pd.isna(row["refetch_from"])
        later = log[log["accepted"] & (log["signal"] == r.signal) & (log["zone"] == r.zone) & (log["at"] > r.at)]["at"]
        assert pd.isna(row["next_success_at"]) if later.empty else abs(row["next_success_at"].timestamp() - later.min()) < 1e-3
