"""Triage of fetched API responses: accept for landing or reject with a reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.time import utc_date
from gridlake.schemas import DECLARED_FIELDS

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_WS = "[ \\t\\n\\r]"
# A URL's first path segment, if it is a version such as v4.
_VERSION = r"^[^:/?#]+://[^/?#]*/(v[0-9]+)(?:[/?#]|$)"


def cleaned_body(body: Column) -> Column:
    """The body without one leading byte-order mark and surrounding JSON white space."""
    no_bom = F.regexp_replace(body, "^\\x{FEFF}", "")
    return F.regexp_replace(no_bom, f"^{_WS}+|{_WS}+$", "")


def json_object(body: Column) -> Column:
    """The cleaned body when it is one complete JSON object, else null.

    Spark's parser stops after the first complete value, so the text is
    read inside an array and inside an object: trailing content survives
    at most one of the two wrappers, and the array must hold one element.
    JSON allows an object to repeat a key; readers then take the last value.
    """
    text = cleaned_body(body)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(text.startswith("{") & alone & closed, text)


@dataclass
class Triage:
    """Triage of a response log.

    ``classified`` has one row per distinct response, with ``accepted`` and
    ``reason``; accepted ones also have their cleaned body (``text``), its
    ``history`` as one text an hour, and the zone it names (``body_zone``).
    """

    classified: DataFrame

    @property
    def report(self) -> DataFrame:
        return self.classified.select("response_id", "signal", "zone", "accepted", "reason")

    @property
    def accepted(self) -> DataFrame:
        return self.classified.where("accepted").drop("reason", "accepted")

    @property
    def rejected(self) -> DataFrame:
        return self.classified.where("NOT accepted").drop("text", "history", "body_zone", "accepted")

    def raise_on_rejections(self) -> None:
        """Strict mode: fail the run when any response was rejected."""
        bad = self.rejected.select("response_id", "reason").limit(5).collect()
        if bad:
            raise ValueError(f"rejected responses (first {len(bad)}): {[tuple(r) for r in bad]}")


def triage(responses: DataFrame, strict: bool = False) -> Triage:
    """Classify every distinct response as accepted or rejected.

    Checks, first failure wins: ``status`` (not 200), ``empty_body`` (null
    or white space), ``not_json`` (not exactly one JSON object after
    dropping a byte-order mark and white space), ``no_history`` (no array
    field ``history``).  Responses logged twice are identical and count once.
    """
    body, status = F.col("body"), F.col("status")
    parsed = responses.dropDuplicates(["response_id"]).withColumn("text", json_object(body))
    parsed = parsed.withColumn("fields", F.from_json("text", "history array<string>, zone string"))
    blank = body.isNull() | (F.regexp_replace(body, f"{_WS}", "") == "")
    reason = (
        F.when(status.isNull() | (status != 200), F.lit("status"))
        .when(blank, F.lit("empty_body"))
        .when(F.col("text").isNull(), F.lit("not_json"))
        .when(F.col("fields.history").isNull(), F.lit("no_history"))
    )
    columns = [F.col("fields.history").alias("history"), F.col("fields.zone").alias("body_zone"), reason.alias("reason")]
    classified = parsed.select(*responses.columns, "text", *columns).withColumn("accepted", F.col("reason").isNull())
    result = Triage(classified)
    if strict:
        result.raise_on_rejections()
    return result


def response_error_summary(triaged: Triage) -> DataFrame:
    """Daily counts of responses by signal and outcome ('accepted' or the reason)."""
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    rows = triaged.classified.select(utc_date("requested_at").alias("date"), "signal", outcome)
    return rows.groupBy("date", "signal", "outcome").agg(F.count("*").alias("responses"))


def fetch_run_metrics(triaged: Triage) -> DataFrame:
    """Per fetch run: responses, acceptances, rejections and hours landed."""
    return triaged.classified.groupBy("run_id").agg(
        F.min("zone").alias("zone"),
        F.count("*").alias("responses"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.size("history"))), F.lit(0)).cast("bigint").alias("hours_landed"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def ingestion_manifest(triaged: Triage) -> DataFrame:
    """Size, checksum and API version of every accepted response, from its body exactly as received."""
    body = F.col("body").cast("binary")
    version = F.regexp_extract("source_url", _VERSION, 1)
    return triaged.accepted.select(
        "response_id",
        "run_id",
        "signal",
        "requested_at",
        "source_url",
        F.when(version != "", version).alias("api_version"),
        F.octet_length(body).cast("bigint").alias("body_bytes"),
        F.sha2(body, 256).alias("sha256"),
        F.size("history").alias("n_records"),
    )


def next_successes(triaged: Triage) -> DataFrame:
    """Rejected responses with the time of the next accepted one for the same signal and zone."""
    # Latest first, so that the frame grows row by row.
    later = Window.partitionBy("signal", "zone").orderBy(-F.unix_micros("requested_at")).rangeBetween(Window.unboundedPreceding, -1)
    rows = triaged.classified.select("response_id", "signal", "zone", "requested_at", "reason", "accepted")
    success = F.min(F.when(F.col("accepted"), F.col("requested_at"))).over(later)
    return rows.withColumn("next_success_at", success).where(~F.col("accepted")).drop("accepted")


def schema_drift_report(triaged: Triage, declared: dict[str, dict[str, tuple[str, ...]]]) -> DataFrame:
    """Keys of accepted bodies that the declared document schemas do not know.

    ``declared`` maps signal to level ('document', 'hour', optionally
    'mix') to the known field names.  Keys are collected per response and
    level, deduplicated there, and counted per (signal, level, field).
    Map keys of ``import`` and ``export`` are data and never inspected.
    """

    def keys_of(texts: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.coalesce(F.json_object_keys(t), F.array()))))

    mixes = F.transform("history", lambda h: F.get_json_object(h, "$.mix"))
    levels = F.array(
        *(F.struct(F.lit(level).alias("level"), keys_of(texts).alias("keys")) for level, texts in (("document", F.array("text")), ("hour", F.col("history")), ("mix", mixes)))
    )
    per_level = triaged.accepted.select("response_id", "signal", F.inline(levels))
    fields = per_level.select("response_id", "signal", "level", F.explode("keys").alias("field"))
    known = [
        (signal, level, name)
        for signal, by_level in declared.items()
        for level, names in by_level.items()
        for name in names
    ]
    spark = triaged.accepted.sparkSession
    known_df = spark.createDataFrame(known, "signal string, level string, field string")
    levels_df = spark.createDataFrame(
        [(signal, level) for signal, by_level in declared.items() for level in by_level], "signal string, level string"
    )
    # Only levels declared for a signal are inspected (flows have no mix level).
    checked = fields.join(F.broadcast(levels_df), ["signal", "level"])
    unknown = checked.join(F.broadcast(known_df), ["signal", "level", "field"], "left_anti")
    return unknown.groupBy("signal", "level", "field").agg(F.count_distinct("response_id").alias("responses"))


# Reference SQL (DuckDB) for triage and the response reports.

_WS_RE = "[ \\t\\n\\r]"

RESPONSE_TRIAGE_SQL = f"""
WITH r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
c AS (
  SELECT *, regexp_replace(regexp_replace(body, '^\\x{{FEFF}}', ''), '^{_WS_RE}+|{_WS_RE}+$', '', 'g') AS t FROM r
), k AS (
  SELECT *, CASE
    WHEN status IS NULL OR status <> 200 THEN 'status'
    WHEN body IS NULL OR regexp_replace(body, '{_WS_RE}', '', 'g') = '' THEN 'empty_body'
    WHEN NOT (left(t, 1) = '{{' AND json_valid(t)) THEN 'not_json'
    WHEN json_type(t, '$.history') IS DISTINCT FROM 'ARRAY' THEN 'no_history'
  END AS reason FROM c
)
SELECT response_id, signal, zone, reason IS NULL AS accepted, reason FROM k"""

RESPONSE_ERROR_SUMMARY_SQL = f"""
WITH tr AS ({RESPONSE_TRIAGE_SQL}),
r AS (SELECT response_id, any_value(requested_at) AS requested_at FROM api_responses GROUP BY 1)
SELECT CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE) AS date, tr.signal,
       CASE WHEN tr.accepted THEN 'accepted' ELSE tr.reason END AS outcome, count(*) AS responses
FROM tr JOIN r USING (response_id) GROUP BY 1, 2, 3"""

FETCH_RUN_METRICS_SQL = f"""
WITH tr AS ({RESPONSE_TRIAGE_SQL}),
r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
c AS (SELECT r.*, tr.accepted,
             CASE WHEN tr.accepted THEN json_array_length(
               regexp_replace(regexp_replace(r.body, '^\\x{{FEFF}}', ''), '^{_WS_RE}+|{_WS_RE}+$', '', 'g'),
               '$.history') END AS n
      FROM r JOIN tr USING (response_id))
SELECT run_id, min(zone) AS zone, count(*) AS responses, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS rejected, CAST(coalesce(sum(n), 0) AS BIGINT) AS hours_landed,
       min(requested_at) AT TIME ZONE 'UTC' AS first_requested_at, max(requested_at) AT TIME ZONE 'UTC' AS last_requested_at
FROM c GROUP BY 1"""


def _drift_sql(declared: dict[str, dict[str, tuple[str, ...]]]) -> str:
    known = ", ".join(
        f"('{signal}', '{level}', '{name}')"
        for signal, by_level in declared.items()
        for level, names in by_level.items()
        for name in names
    )
    levels = ", ".join(f"('{signal}', '{level}')" for signal, by_level in declared.items() for level in by_level)
    return f"""
WITH tr AS ({RESPONSE_TRIAGE_SQL}),
r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
a AS (SELECT r.response_id, r.signal,
             CAST(regexp_replace(regexp_replace(r.body, '^\\x{{FEFF}}', ''), '^{_WS_RE}+|{_WS_RE}+$', '', 'g') AS JSON) AS j
      FROM r JOIN tr USING (response_id) WHERE tr.accepted),
h AS (SELECT response_id, signal, unnest(CAST(j -> '$.history' AS JSON[])) AS e FROM a),
f AS (
  SELECT response_id, signal, 'document' AS level, unnest(json_keys(j)) AS field FROM a
  UNION ALL
  SELECT response_id, signal, 'hour', unnest(json_keys(e)) FROM h WHERE json_type(e) = 'OBJECT'
  UNION ALL
  SELECT response_id, signal, 'mix', unnest(json_keys(e -> '$.mix')) FROM h
  WHERE json_type(e) = 'OBJECT' AND json_type(e -> '$.mix') = 'OBJECT'
),
known(signal, level, field) AS (VALUES {known}),
levels(signal, level) AS (VALUES {levels})
SELECT f.signal, f.level, f.field, count(DISTINCT f.response_id) AS responses
FROM f JOIN levels USING (signal, level)
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.signal = f.signal AND k.level = f.level AND k.field = f.field)
GROUP BY 1, 2, 3"""


SCHEMA_DRIFT_REPORT_SQL = _drift_sql(DECLARED_FIELDS)


# Landing of the accepted responses with the run stamp 2026-07-01T06:00:00Z.
BRONZE_LANDING_SQL = f"""
WITH tr AS ({RESPONSE_TRIAGE_SQL}),
r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
a AS (SELECT r.*, CAST(regexp_replace(regexp_replace(r.body, '^\\x{{FEFF}}', ''), '^{_WS_RE}+|{_WS_RE}+$', '', 'g') AS JSON) AS j
      FROM r JOIN tr USING (response_id) WHERE tr.accepted)
SELECT response_id, signal, coalesce(j ->> '$.zone', zone) AS zone, source_url,
       '2026-07-01T06:00:00.000Z' AS ingestion_timestamp, '2026' AS year, '07' AS month, '01' AS day,
       '20260701T060000000000Z' AS ingestion_id, CAST(json_array_length(j, '$.history') AS INTEGER) AS n_records
FROM a"""


INGESTION_MANIFEST_SQL = f"""
WITH tr AS ({RESPONSE_TRIAGE_SQL}),
r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1)
SELECT response_id, run_id, r.signal, requested_at AT TIME ZONE 'UTC' AS requested_at, source_url,
       nullif(regexp_extract(source_url, '{_VERSION}', 1), '') AS api_version,
       octet_length(encode(body)) AS body_bytes, sha256(body) AS sha256,
       CAST(json_array_length(regexp_replace(regexp_replace(body, '^\\x{{FEFF}}', ''), '^{_WS_RE}+|{_WS_RE}+$', '', 'g'), '$.history') AS INTEGER) AS n_records
FROM r JOIN tr USING (response_id) WHERE tr.accepted"""

REJECTED_RESPONSE_ARCHIVE_SQL = f"""
WITH tr AS ({RESPONSE_TRIAGE_SQL}),
r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1)
SELECT response_id, run_id, r.signal, r.zone, requested_at AT TIME ZONE 'UTC' AS requested_at, source_url, status, tr.reason, body AS raw
FROM r JOIN tr USING (response_id) WHERE NOT tr.accepted"""
