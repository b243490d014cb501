"""Edge cases of flattening, deduplication, Gold tables, triage and landing on small invented inputs."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from gridlake.functions.time import date_partition_columns, parse_utc, utc_date
from gridlake.plans import silver
from gridlake.schemas import SIGNAL_FLOWS, SIGNAL_MIX, SILVER_FLOWS, SILVER_MIX, SOURCES
from gridlake.sources import bronze, responses, zones

from builders import doc, flow_docs, flow_hour, mix_docs, mix_hour, path

MORNING, NOON, EVENING = "2027-02-28T05:00:00Z", "2027-02-28T11:00:00.000Z", "2027-02-28T23:00:00.250Z"
RESPONSE = "response_id bigint, run_id bigint, signal string, zone string, requested_at timestamp, source_url string, status int, content_type string, body string"
PAYLOAD = "payload_id bigint, fetched_at timestamp, source_url string, status int, body string"


def at(hour, minute=0, day=28):
    return dt.datetime(2027, 2, day, hour, minute)


def mix(spark, *docs):
    """Silver mix of documents given as (file name, zone, hours) in order of arrival."""
    return silver.silver_mix(mix_docs(spark, [doc(path(SIGNAL_MIX, name, "2027/03/01"), zone, hours) for name, zone, hours in docs]))


def flows(spark, *docs):
    return silver.silver_flows(flow_docs(spark, [doc(path(SIGNAL_FLOWS, name, "2027/03/01"), zone, hours) for name, zone, hours in docs]))


@pytest.mark.parametrize("text, micros", [("2028-02-29T00:30:00+05:30", 0), ("2028-02-28T19:00:00", 0), ("2028-02-28T19:00:00.25Z", 250_000), ("2028-02-28T14:00:00.000-05:00", 0)])
@pytest.mark.parametrize("session", ["UTC", "Pacific/Auckland"])
def test_times_are_instants_whatever_the_session_zone(spark, text, micros, session):
    spark.conf.set("spark.sql.session.timeZone", session)
    try:
        row = spark.range(1).select(parse_utc(F.lit(text)).alias("t")).select(F.unix_micros("t").alias("u"), utc_date("t").alias("d"), *date_partition_columns("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.u == int(dt.datetime(2028, 2, 28, 19, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + micros
    assert (row.d, row.year, row.month, row.day) == (dt.date(2028, 2, 28), 2028, 2, 28)


def test_text_that_is_no_time_fails(spark):
    with pytest.raises(Exception):
        spark.range(1).select(parse_utc(F.lit("noon-ish"))).collect()


def test_mix_columns_keep_their_types_and_places(spark):
    given = {s: float(i) for i, s in enumerate(SOURCES) if s not in ("gas", "unknown")}
    hour = mix_hour(EVENING, flags=(None, "MODEL_B", None), inner_flags=(True, "ignored", "partial"), **given, hd=7.0, bc=6.0, exports=5.0)
    table = mix(spark, ("m1", "OD-N", [hour]))
    assert table.schema == SILVER_MIX
    row = table.first()
    assert {s: row[s] for s in SOURCES} == {**given, "gas": None, "unknown": None}
    assert (row.hydro_storage_charge, row.hydro_storage_discharge, row.battery_storage_charge, row.battery_storage_discharge) == (None, 7.0, 6.0, None)
    assert (row.flows_imports, row.flows_exports, row.isEstimated, row.estimationMethod, row.breakdownType) == (None, 5.0, True, "MODEL_B", "partial")


def test_hours_without_storage_structs_have_nulls(spark):
    row = mix(spark, ("m1", "TS", [mix_hour(NOON, storage=False, oil=2.0)])).first()
    assert row.oil == 2.0 and all(row[c] is None for c in SILVER_MIX.fieldNames() if "storage" in c or c.startswith("flows_"))


def test_arrival_decides_between_revisions(spark):
    first = ("m1", "KV", [mix_hour(MORNING, updated="2027-03-05T00:00:00Z", hydro=11.0, gas=4.0), mix_hour(NOON, hydro=12.0), mix_hour(NOON, hydro=13.0)])
    second = ("m2", "KV", [mix_hour(MORNING, updated="2027-02-28T06:00:00Z", hydro=21.0)])
    other = ("m3", "TS", [mix_hour(MORNING, hydro=99.0)])
    got = {(r.zone, r.datetime.hour): (r.hydro, r.gas) for r in mix(spark, second, other, first).collect()}
    assert got == {("KV", 5): (21.0, None), ("KV", 11): (13.0, None), ("TS", 5): (99.0, None)}


def test_flows_keep_what_newer_documents_leave_out(spark):
    table = flows(
        spark,
        ("f1", "KV", [flow_hour(NOON, imports={"MR-SE": 8.0, "OPF_E": 6.0}, exports={"MR-SE": 0.0})]),
        ("f2", "KV", [flow_hour(NOON, imports={"MR-SE": 9.0, "OPF_E": None}), flow_hour(EVENING, imports=None, exports={})]),
    )
    assert table.schema == SILVER_FLOWS
    assert sorted((r.direction, r.flow_zone, r.power_mw) for r in table.collect()) == [("export", "MR-SE", 0.0), ("import", "MR-SE", 9.0), ("import", "OPF_E", 6.0)]


# Made-up response bodies, most of them deliberately broken.
BODIES = {
    "status": [(404, '{"history": []}'), (None, "{}")],
    "empty_body": [(200, None), (200, "\t\r\n")],
    "not_json": [(200, "busy"), (200, '{"history": []} {}'), (200, '{"history": []}]'), (200, '["history"]'), (200, '{"history": [1,')],
    "no_history": [(200, "{}"), (200, '{"history": {"a": 1}}'), (200, '{"history": "[]"}'), (200, '{"history": [], "history": null}')],
    None: [(200, '﻿\n{"history": []}\n'), (200, '{"history": null, "history": [{}]}')],
}


def responses_of(spark, bodies, signal=SIGNAL_FLOWS):
    rows = [(i, 1, signal, "KV", at(12), f"https://grid.test/v7/flows?n={i}", status, None, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE)


def test_triage_gives_the_first_reason(spark):
    cases = [(reason, case) for reason, cases in BODIES.items() for case in cases]
    log = responses_of(spark, [case for _, case in cases])
    report = responses.triage(log.unionByName(log)).report.collect()
    assert {r.response_id: r.reason for r in report} == {i: reason for i, (reason, _) in enumerate(cases)} and len(report) == len(cases)
    with pytest.raises(ValueError):
        responses.triage(log, strict=True)


def test_landed_documents_keep_their_text(spark, scratch):
    body = '{\n "zone": "OD-N", "file_path": "mine", "extra": 1.50,\n "history": [{"datetime": "2027-02-28T11:00:00Z", "export": {"TS": 3}}]\n}'
    run = dt.datetime(2027, 3, 1, 4, 30, tzinfo=dt.timezone.utc)
    stamped = bronze.stamped_documents(responses.triage(responses_of(spark, [(200, body)])), run)
    row = stamped.first()
    assert (row.zone, row.n_records, row.ingestion_id, row.ingestion_timestamp) == ("OD-N", 1, "20270301T043000000000Z", "2027-03-01T04:30:00.000Z")
    stored = json.loads(row.document)
    assert '"extra": 1.50' in row.document and stored["source_url"].startswith("https://grid.test") and stored["file_path"] == row.file_path
    assert [bronze.land(stamped, scratch, run)[SIGNAL_FLOWS] for _ in range(2)] == [1, 0]
    read = bronze.read_bronze(spark, scratch, SIGNAL_FLOWS)
    assert read.collect() == bronze.parsed_documents(stamped, SIGNAL_FLOWS).select(read.columns).collect()
    assert [(r.zone, r.direction, r.power_mw) for r in silver.silver_flows(read).collect()] == [("OD-N", "export", 3.0)]


def test_scans_skip_side_files_and_stop_at_broken_ones(spark, scratch):
    assert bronze.read_bronze(spark, scratch, SIGNAL_MIX).count() == 0
    folder = f"{bronze.signal_folder(scratch, SIGNAL_MIX)}/year=2027/month=03/day=01"
    os.makedirs(folder)
    # Made-up files; the last one is deliberately cut short.
    for name, text in (("x.metadata.json", '{"rows": 3}'), ("y.json", '{"zone": "TS", "history": []}'), ("z.json", '{"zone": "TS"')):
        if name == "z.json":
            assert [r.zone for r in bronze.read_bronze(spark, scratch, SIGNAL_MIX).collect()] == ["TS"]
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    with pytest.raises(Exception):
        bronze.read_bronze(spark, scratch, SIGNAL_MIX).collect()


def test_zone_names_over_snapshots(spark):
    # Made-up metadata: names change, a zone vanishes, one code is repeated, one fetch fails.
    bodies = [
        '{"KV": {"zoneName": "Kavel"}, "TS": {"zoneName": "Tessen"}}',
        '{"KV": {"zoneName": "first"}, "KV": {"zoneName": " Kavel "}, "OD-N": {"tier": 2}, "MR-SE": "bare"}',
        "<h1>502</h1>",
    ]
    payloads = spark.createDataFrame([(i, at(i), "u", 200, body) for i, body in enumerate(bodies)], PAYLOAD)
    before = {tuple(r) for r in zones.zone_dimension(payloads).collect()}
    settings = spark.conf.getAll
    responses.triage(responses_of(spark, BODIES[None])).report.collect()
    assert before == {tuple(r) for r in zones.zone_dimension(payloads).collect()} == {("KV", " Kavel "), ("OD-N", None)}
    assert spark.conf.getAll == settings
    assert {tuple(r) for r in zones.zone_name_history(payloads).collect()} == {
        ("KV", "Kavel", at(0), at(1)), ("TS", "Tessen", at(0), at(1)), ("KV", " Kavel ", at(1), None), ("OD-N", None, at(1), None),
    }
