"""Declared schemas of every layer.

Bronze documents are read with these schemas instead of an inference pass,
and Silver and Gold frames are conformed to them so that empty inputs still
produce typed, correctly ordered tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten generation sources, in the fixed column order of every output.
SOURCES = (
    "nuclear",
    "geothermal",
    "biomass",
    "coal",
    "wind",
    "solar",
    "hydro",
    "gas",
    "oil",
    "unknown",
)

# Sources counted as renewable by the renewable-share reports.
RENEWABLE_SOURCES = ("wind", "solar", "hydro", "biomass", "geothermal")

SIGNAL_MIX = "electricity_mix"
SIGNAL_FLOWS = "electricity_flows"
SIGNALS = (SIGNAL_MIX, SIGNAL_FLOWS)

_D = T.DoubleType()
_S = T.StringType()


def _storage() -> T.StructType:
    return T.StructType([T.StructField("charge", _D), T.StructField("discharge", _D)])


MIX_STRUCT = T.StructType(
    [T.StructField(s, _D) for s in SOURCES]
    + [
        T.StructField("hydro storage", _storage()),
        T.StructField("battery storage", _storage()),
        T.StructField(
            "flows",
            T.StructType([T.StructField("imports", _D), T.StructField("exports", _D)]),
        ),
        T.StructField("isEstimated", T.BooleanType()),
        T.StructField("estimationMethod", _S),
        T.StructField("breakdownType", _S),
    ]
)

MIX_HOUR = T.StructType(
    [
        T.StructField("datetime", _S),
        T.StructField("updatedAt", _S),
        T.StructField("isEstimated", T.BooleanType()),
        T.StructField("estimationMethod", _S),
        T.StructField("breakdownType", _S),
        T.StructField("ingestion_timestamp", _S),
        T.StructField("mix", MIX_STRUCT),
    ]
)

FLOW_HOUR = T.StructType(
    [
        T.StructField("datetime", _S),
        T.StructField("updatedAt", _S),
        T.StructField("ingestion_timestamp", _S),
        T.StructField("import", T.MapType(_S, _D)),
        T.StructField("export", T.MapType(_S, _D)),
    ]
)

_DOC_FIELDS = [
    T.StructField("zone", _S),
    T.StructField("temporalGranularity", _S),
    T.StructField("unit", _S),
    T.StructField("ingestion_timestamp", _S),
    T.StructField("source_url", _S),
]

# A Bronze document as stored on disk (one JSON object).
MIX_DOCUMENT = T.StructType(_DOC_FIELDS + [T.StructField("history", T.ArrayType(MIX_HOUR))])
FLOW_DOCUMENT = T.StructType(_DOC_FIELDS + [T.StructField("history", T.ArrayType(FLOW_HOUR))])

# A document together with the path it is stored under; the path orders
# revisions of the same hour.
MIX_DOCUMENT_ROW = T.StructType([T.StructField("file_path", _S)] + MIX_DOCUMENT.fields)
FLOW_DOCUMENT_ROW = T.StructType([T.StructField("file_path", _S)] + FLOW_DOCUMENT.fields)

DOCUMENT_ROW_BY_SIGNAL = {SIGNAL_MIX: MIX_DOCUMENT_ROW, SIGNAL_FLOWS: FLOW_DOCUMENT_ROW}

# Declared top-level, hour-level and mix-level field names of the documents.
DECLARED_FIELDS = {
    SIGNAL_MIX: {
        "document": tuple(f.name for f in MIX_DOCUMENT.fields),
        "hour": tuple(f.name for f in MIX_HOUR.fields),
        "mix": tuple(f.name for f in MIX_STRUCT.fields),
    },
    SIGNAL_FLOWS: {
        "document": tuple(f.name for f in FLOW_DOCUMENT.fields),
        "hour": tuple(f.name for f in FLOW_HOUR.fields),
    },
}

# Columns shared by both Silver tables, after the measures.
COMMON = T.StructType(
    [
        T.StructField("zone", _S),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("updatedAt", T.TimestampType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("temporalGranularity", _S),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.ByteType()),
        T.StructField("day", T.ByteType()),
    ]
)

STORAGE_COLUMNS = (
    "hydro_storage_charge",
    "hydro_storage_discharge",
    "battery_storage_charge",
    "battery_storage_discharge",
    "flows_imports",
    "flows_exports",
)

SILVER_MIX = T.StructType(
    [
        T.StructField("isEstimated", T.BooleanType()),
        T.StructField("estimationMethod", _S),
        T.StructField("breakdownType", _S),
    ]
    + [T.StructField(s, _D) for s in SOURCES]
    + [T.StructField(c, _D) for c in STORAGE_COLUMNS]
    + COMMON.fields
)

SILVER_FLOWS = T.StructType(
    [
        T.StructField("direction", _S),
        T.StructField("flow_zone", _S),
        T.StructField("power_mw", _D),
    ]
    + COMMON.fields
)

MIX_KEY = ("zone", "datetime")
FLOW_KEY = ("zone", "datetime", "direction", "flow_zone")
SILVER_PARTITIONS = ("year", "month", "day")

ZONE_DIMENSION = T.StructType([T.StructField("zone", _S), T.StructField("zoneName", _S)])


def daily_flow_schema(direction: str) -> T.StructType:
    """Gold daily imports or exports; the counterparty is named by direction."""
    party, measure = _flow_names(direction)
    return T.StructType(
        [
            T.StructField("zone", _S),
            T.StructField("date", T.DateType()),
            T.StructField(party, _S),
            T.StructField(measure, _D),
            T.StructField("ingestion_timestamp", T.TimestampType()),
            T.StructField(f"{party}_name", _S),
            T.StructField("zone_name", _S),
        ]
    )


def _flow_names(direction: str) -> tuple[str, str]:
    if direction == "import":
        return "source_zone", "imports_mwh"
    if direction == "export":
        return "destination_zone", "exports_mwh"
    raise ValueError(f"direction must be 'import' or 'export', not {direction!r}")


def flow_names(direction: str) -> tuple[str, str]:
    """(counterparty column, measure column) of a Gold flow table."""
    return _flow_names(direction)


RELATIVE_MIX = T.StructType(
    [T.StructField("zone", _S)]
    + [T.StructField(f"{s}_pct", _D) for s in SOURCES]
    + [
        T.StructField("zone_name", _S),
        T.StructField("date", T.DateType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)
