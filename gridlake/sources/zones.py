"""Zone metadata snapshots to the zone dimension and its name history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.conform import conform
from gridlake.operators.dedup import keep_latest
from gridlake.schemas import ZONE_DIMENSION
from gridlake.sources.responses import json_object


def good_snapshots(payloads: DataFrame) -> DataFrame:
    """Fetches with status 200 whose body is one complete JSON object."""
    parsed = payloads.where(F.col("status") == 200).select("payload_id", "fetched_at", json_object(F.col("body")).alias("text"))
    return parsed.where(F.col("text").isNotNull())


def _zone_rows(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot, zone) whose entry is an object; name verbatim. The last entry of a repeated code counts."""
    entries = snapshots.select("payload_id", "fetched_at", F.posexplode(F.from_json("text", "map<string,string>")).alias("position", "zone", "entry"))
    last = keep_latest(entries, ["payload_id", "zone"], [F.col("position")])
    objects = last.where(F.col("entry").startswith("{") & F.json_object_keys("entry").isNotNull())
    return objects.select("payload_id", "fetched_at", "zone", F.from_json("entry", "zoneName string")["zoneName"].alias("zoneName"))


def zone_dimension(payloads: DataFrame) -> DataFrame:
    """Zone code to name, from the latest good snapshot.

    The snapshot is chosen with one global ``max_by`` (partial aggregation,
    one row per task), then only that body is taken apart.
    """
    latest = good_snapshots(payloads).agg(F.max_by(F.struct("payload_id", "fetched_at", "text"), F.struct("fetched_at", "payload_id")).alias("last"))
    return conform(_zone_rows(latest.where(F.col("last").isNotNull()).select("last.*")).select("zone", "zoneName"), ZONE_DIMENSION)


def zone_name_history(payloads: DataFrame) -> DataFrame:
    """Validity intervals of each zone's name across good snapshots.

    A zone's state in a snapshot is its name (null allowed) or absence.  A
    version starts at a snapshot where the zone is present and either was
    absent from the previous good snapshot or had another name there; it
    ends at the next snapshot where the state changes (``valid_to``), or
    stays open (null).
    """
    snaps = good_snapshots(payloads)
    # Sequence numbers of the good snapshots: one narrow row per metadata
    # fetch, so this ordering window stays tiny however many zones exist.
    seq = snaps.select(
        "payload_id",
        "fetched_at",
        F.row_number().over(Window.orderBy("fetched_at", "payload_id")).alias("seq"),
    )
    present = _zone_rows(snaps).join(seq.select("payload_id", "seq"), "payload_id")
    w = Window.partitionBy("zone").orderBy("seq")
    starts = (
        present.withColumn("prev_seq", F.lag("seq").over(w))
        .withColumn("prev_name", F.lag("zoneName").over(w))
        .withColumn(
            "starts",
            (
                F.col("prev_seq").isNull()
                | (F.col("prev_seq") != F.col("seq") - 1)
                | ~F.col("prev_name").eqNullSafe(F.col("zoneName"))
            ).cast("int"),
        )
        .withColumn("version", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    versions = starts.groupBy("zone", "version").agg(
        F.min_by("zoneName", "seq").alias("zoneName"),
        F.min("fetched_at").alias("valid_from"),
        (F.max("seq") + 1).alias("end_seq"),
    )
    ends = seq.select(F.col("seq").alias("end_seq"), F.col("fetched_at").alias("valid_to"))
    return versions.join(ends, "end_seq", "left").select("zone", "zoneName", "valid_from", "valid_to")


# Reference SQL (DuckDB): the zone dimension from the latest good snapshot.
ZONE_DIMENSION_SQL = """
WITH good AS (
  SELECT payload_id, fetched_at, body FROM zone_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), latest AS (
  SELECT body FROM good ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), kv AS (
  SELECT unnest(map_entries(CAST(CAST(body AS JSON) AS MAP(VARCHAR, JSON)))) AS e FROM latest
)
SELECT e.key AS zone, e.value ->> '$.zoneName' AS zoneName FROM kv
WHERE json_type(e.value) = 'OBJECT'
"""


def zone_dimension_as_of(history: DataFrame, as_of) -> DataFrame:
    """The zone lookup as it stood at ``as_of``: each zone's name version valid then.

    A version is valid from its ``valid_from`` (inclusive) to its
    ``valid_to`` (exclusive, open when null); zones absent at that instant
    have no row.
    """
    t = F.lit(as_of).cast("timestamp")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return conform(history.where(valid), ZONE_DIMENSION)


# Reference SQL (DuckDB): the lookup valid at 2026-04-01T00:00Z, replaying the
# good snapshots up to that instant.
ZONE_DIMENSION_AS_OF_SQL = """
WITH good AS (
  SELECT payload_id, fetched_at, body FROM zone_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND fetched_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
), latest AS (
  SELECT body FROM good ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), kv AS (
  SELECT unnest(map_entries(CAST(CAST(body AS JSON) AS MAP(VARCHAR, JSON)))) AS e FROM latest
)
SELECT e.key AS zone, e.value ->> '$.zoneName' AS zoneName FROM kv
WHERE json_type(e.value) = 'OBJECT'
"""

# Reference SQL (DuckDB): name versions across the good snapshots.
ZONE_NAME_HISTORY_SQL = """
WITH good AS (
  SELECT payload_id, fetched_at, body, row_number() OVER (ORDER BY fetched_at, payload_id) AS seq
  FROM zone_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), kv AS (
  SELECT seq, fetched_at, unnest(map_entries(CAST(CAST(body AS JSON) AS MAP(VARCHAR, JSON)))) AS e FROM good
), p AS (
  SELECT seq, fetched_at, e.key AS zone, e.value ->> '$.zoneName' AS zoneName FROM kv WHERE json_type(e.value) = 'OBJECT'
), l AS (
  SELECT *, lag(seq) OVER w AS ps, lag(zoneName) OVER w AS pn FROM p WINDOW w AS (PARTITION BY zone ORDER BY seq)
), s AS (
  SELECT *, sum(CASE WHEN ps IS NULL OR ps <> seq - 1 OR pn IS DISTINCT FROM zoneName THEN 1 ELSE 0 END)
              OVER (PARTITION BY zone ORDER BY seq ROWS UNBOUNDED PRECEDING) AS v
  FROM l
), g AS (
  SELECT zone, v, max(zoneName) AS zoneName, min(fetched_at) AS valid_from, max(seq) + 1 AS end_seq FROM s GROUP BY 1, 2
)
SELECT g.zone, g.zoneName, g.valid_from AT TIME ZONE 'UTC' AS valid_from, n.fetched_at AT TIME ZONE 'UTC' AS valid_to
FROM g LEFT JOIN good n ON n.seq = g.end_seq
"""
