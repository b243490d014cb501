"""Landing and merging: nothing stored is lost, and nothing unchanged is rewritten."""

import datetime as dt
import json
import os

from builders import  flow_docs, mix_docs, path
from gridlake.plans import  silver
from gridlake.schemas import SIGNAL_FLOWS
from gridlake.sources import bronze, responses, zones
from gridlake.streaming import incremental

RUN = dt.datetime(2026, 9, 1, 1, tzinfo=dt.timezone.utc)
RESPONSE = "response_id bigint, run_id bigint, signal string, zone string, requested_at timestamp, source_url string, status int, content_type string, body string"


def _stamped(spark, bodies):
    # Made-up responses for the test.
    rows = [(i, 1, SIGNAL_FLOWS, "KV", dt.datetime(2026, 9, 1), "u", 200, None, json.dumps(b)) for i, b in bodies.items()]
    return bronze.stamped_documents(responses.triage(spark.createDataFrame(rows, RESPONSE)), RUN)


def _body(power, **more):
    return {"history": [{"datetime": "2026-09-01T00:00:00.000Z", "import": {"TS": power}}], **more}


def test_landings_of_one_stamp_add_up_and_reruns_add_nothing(spark, scratch):
    first, second = _stamped(spark, {1: _body(1.0, zone="KV")}), _stamped(spark, {2: _body(2.0, zone="KV"), 3: _body(9.0)})
    for stamped in (first, second, second, first):
        bronze.land(stamped, scratch, RUN)
    docs = bronze.read_bronze(spark, scratch, SIGNAL_FLOWS)
    assert docs.count() == 3 and docs.select("file_path").distinct().count() == 3
    report = bronze.read_landing_report(spark, scratch, RUN, second)
    assert sorted(r.response_id for r in report.collect()) == [2, 3]
    # The later response of the zone wins.
    assert [r.power_mw for r in silver.silver_flows(docs).where("zone = 'KV'").collect()] == [2.0]


def test_a_compaction_among_landings_loses_and_doubles_nothing(spark, scratch):
    """Documents land before, during and after; runs read all of them, and the stream takes each once."""
    seen = []

    def stream():
        take = lambda batch: seen.extend(r.file_path for r in batch.select("file_path").collect())
        incremental.start_silver_stream(spark, scratch, SIGNAL_FLOWS, f"{scratch}/silver", f"{scratch}/stream", after=take).awaitTermination()

    for number in range(5):
        if number == 3:
            packed = f"{scratch}/packed-store"
            bronze.compact(spark, scratch, packed, SIGNAL_FLOWS)
        if number == 4:
            bronze.switch_over(spark, scratch, packed, [SIGNAL_FLOWS])
            assert bronze.active_root(spark, scratch) == packed
        bronze.land(_stamped(spark, {number: _body(float(number), zone=f"Z{number}")}), bronze.active_root(spark, scratch), RUN)
        if number in (1, 4):
            stream()
    # Landing something again after the compaction adds nothing.
    assert bronze.land(_stamped(spark, {2: _body(2.0, zone="Z2")}), packed, RUN) == {"electricity_mix": 0, SIGNAL_FLOWS: 0}
    docs = bronze.read_bronze(spark, packed, SIGNAL_FLOWS)
    paths = sorted(r.file_path for r in docs.collect())
    assert len(set(paths)) == 5 and sorted(seen) == paths
    assert {tuple(r) for r in incremental.stored_silver(spark, f"{scratch}/silver", SIGNAL_FLOWS).collect()} == {tuple(r) for r in silver.silver_flows(docs).collect()}


def _files(table):
    return {f for _, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_repeated_keys_are_json_and_rejections_are_kept_once(spark, scratch):
    # Made-up response bodies: one repeats a key, one is no JSON.
    bodies = ['{"a": 1, "a": 2, "history": []}', "<html>"]
    rows = [(i, 1, SIGNAL_FLOWS, "KV", dt.datetime(2026, 9, 1), "u", 200, None, b) for i, b in enumerate(bodies)]
    triaged = responses.triage(spark.createDataFrame(rows, RESPONSE))
    assert [r.response_id for r in triaged.accepted.collect()] == [0]
    for _ in range(2):
        bronze.archive_rejected(triaged, scratch)
    assert [(r.response_id, r.raw, r.reason) for r in bronze.read_rejected(spark, scratch).collect()] == [(1, "<html>", "not_json")]


def test_broken_zone_metadata_is_left_out(spark):
    # Made-up metadata snapshots, two of them deliberately broken.
    bodies = ['{"A": {"zoneName": "One"}, "B": "{text"}', '{"A": {"zoneName": "Two"}} trailing', '{"A": {"zoneName": "Thr']
    rows = [(i, dt.datetime(2026, 1, 1 + i), "u", 200, b) for i, b in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp, source_url string, status int, body string")
    assert [tuple(r) for r in zones.zone_dimension(payloads).collect()] == [("A", "One")]
    assert zones.zone_name_history(payloads).count() == 1
