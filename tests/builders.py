"""Small hand-built documents for unit tests (all values are made up for the tests)."""

from __future__ import annotations

from gridlake.schemas import FLOW_DOCUMENT_ROW, MIX_DOCUMENT_ROW, SOURCES

STAMP = "2026-09-01T01:00:00.000Z"


def mix_hour(datetime, updated="2026-09-01T00:15:00.000Z", ingestion=None, flags=(None, None, None), inner_flags=(None, None, None), storage=True, **sources):
    mix = {s: sources.get(s) for s in SOURCES}
    if storage:
        mix["hydro storage"] = {"charge": sources.get("hc"), "discharge": sources.get("hd")}
        mix["battery storage"] = {"charge": sources.get("bc"), "discharge": sources.get("bd")}
        mix["flows"] = {"imports": sources.get("imports"), "exports": sources.get("exports")}
    else:
        mix["hydro storage"] = mix["battery storage"] = mix["flows"] = None
    mix["isEstimated"], mix["estimationMethod"], mix["breakdownType"] = inner_flags
    return {
        "datetime": datetime,
        "updatedAt": updated,
        "isEstimated": flags[0],
        "estimationMethod": flags[1],
        "breakdownType": flags[2],
        "ingestion_timestamp": ingestion,
        "mix": mix,
    }


def flow_hour(datetime, imports=None, exports=None, updated="2026-09-01T00:15:00.000Z", ingestion=None):
    return {"datetime": datetime, "updatedAt": updated, "ingestion_timestamp": ingestion, "import": imports, "export": exports}


def path(signal, stamp_id, day="2026/09/01"):
    y, m, d = day.split("/")
    return f"bronze/{signal}/year={y}/month={m}/day={d}/{stamp_id}.json"


def doc(file_path, zone, history, stamp=STAMP, granularity="hourly", unit="MW", url="https://example.test/api?zone=KV"):
    return {
        "file_path": file_path,
        "zone": zone,
        "temporalGranularity": granularity,
        "unit": unit,
        "ingestion_timestamp": stamp,
        "source_url": url,
        "history": history,
    }


def mix_docs(spark, docs):
    return spark.createDataFrame(docs, MIX_DOCUMENT_ROW)


def flow_docs(spark, docs):
    return spark.createDataFrame(docs, FLOW_DOCUMENT_ROW)


def dimension(spark, rows=(("KV", "Kavel"), ("TS", "Tessen"))):
    return spark.createDataFrame(list(rows), "zone string, zoneName string")
