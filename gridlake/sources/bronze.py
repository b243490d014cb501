"""Bronze: stamped raw JSON documents, landed and scanned back.

Layout under a data root::

    bronze/<signal>/year=YYYY/month=MM/day=DD/...

where the date is the UTC ingestion date.  Landed documents are packed as
JSON lines, one compact document per line, under ``ingestion_id=<stamp>/``
inside the day folder.  Each carries its own ``file_path``, built from stamp,
zone and response id, so documents that share a file still have an order of
their own and a rerun knows what is stored already.  Packed files are gzipped,
with a zone's documents side by side: they repeat most of each other.  The scan
reads any mix of one-document ``.json`` files and JSON-lines part files.

Compaction moves a store to a new root, where what was packed lies under
``packed/<signal>/`` and new documents land under ``bronze/`` as before.
:func:`active_root` names the root in use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.plans.silver import METADATA_SUFFIX
from gridlake.schemas import DOCUMENT_ROW_BY_SIGNAL, MIX_DOCUMENT, FLOW_DOCUMENT, SIGNAL_FLOWS, SIGNAL_MIX
from gridlake.session import path_exists, short_lived_shuffles
from gridlake.sources import responses, sinks
from gridlake.sources.responses import Triage
from gridlake.sources.scans import TASK_BYTES, in_small_tasks, stored_bytes

DOCUMENT_BY_SIGNAL = {SIGNAL_MIX: MIX_DOCUMENT, SIGNAL_FLOWS: FLOW_DOCUMENT}

# Path of a document relative to the data root: from the bronze folder on.
_RELATIVE = r"^.*/(bronze/[^/]+/.*)$"
_FOLDER_DATE = r"year=(\d{4})/month=(\d{2})/day=(\d{2})/"

# A large store is compacted in up to this many parts, of whole days each.
_MOST_PARTS = 16


def run_stamp(run_ts: dt.datetime) -> dict[str, str]:
    """Text forms of one run timestamp (taken as UTC when naive)."""
    ts = run_ts.astimezone(dt.timezone.utc) if run_ts.tzinfo else run_ts
    return {
        "ingestion_timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z",
        "year": f"{ts.year:04d}",
        "month": f"{ts.month:02d}",
        "day": f"{ts.day:02d}",
        "ingestion_id": ts.strftime("%Y%m%dT%H%M%S") + f"{ts.microsecond:06d}Z",
    }


def stamped_documents(triaged: Triage, run_ts: dt.datetime) -> DataFrame:
    """Accepted responses as Bronze documents with their ingestion metadata.

    Each document keeps the body's text and gains top-level
    ``ingestion_timestamp``, ``source_url`` and ``file_path`` at its end, where
    they count even if the body has fields of these names.  One timestamp serves
    the whole run; later responses of a zone have later paths.
    """
    stamp = run_stamp(run_ts)
    zone = F.coalesce("body_zone", "zone")
    day = f"/year={stamp['year']}/month={stamp['month']}/day={stamp['day']}/ingestion_id={stamp['ingestion_id']}/zone="
    number = F.lpad(F.col("response_id").cast("string"), 20, "0")
    file_path = F.concat(F.lit("bronze/"), "signal", F.lit(day), F.coalesce(zone, F.lit("")), F.lit("/"), number)
    fields = F.struct(F.lit(stamp["ingestion_timestamp"]).alias("ingestion_timestamp"), F.col("source_url").alias("source_url"), file_path.alias("file_path"))
    # A document takes one line; inside JSON strings there are no line breaks.
    line = F.regexp_replace("text", r"[\r\n]+", " ")
    opened = F.substring(line, F.lit(1), F.char_length(line) - 1)
    added = F.to_json(fields, {"ignoreNullFields": "false"})
    return triaged.accepted.select(
        "response_id",
        "signal",
        zone.alias("zone"),
        "source_url",
        F.lit(stamp["ingestion_timestamp"]).alias("ingestion_timestamp"),
        F.lit(stamp["year"]).alias("year"),
        F.lit(stamp["month"]).alias("month"),
        F.lit(stamp["day"]).alias("day"),
        F.lit(stamp["ingestion_id"]).alias("ingestion_id"),
        F.size("history").alias("n_records"),
        F.concat(opened, F.lit(","), F.substring(added, F.lit(2), F.char_length(added))).alias("document"),
        file_path.alias("file_path"),
    )


def parsed_documents(stamped: DataFrame, signal: str) -> DataFrame:
    """Stamped documents of one signal as the scan would read them back."""
    schema = DOCUMENT_ROW_BY_SIGNAL[signal]
    return stamped.where(F.col("signal") == signal).select(F.from_json("document", schema).alias("doc")).select("doc.*")


LANDING_REPORT = [
    "response_id",
    "signal",
    "zone",
    "source_url",
    "ingestion_timestamp",
    "year",
    "month",
    "day",
    "ingestion_id",
    "n_records",
]


def signal_folder(data_root: str, signal: str) -> str:
    return f"{data_root.rstrip('/')}/bronze/{signal}"


def packed_folder(data_root: str, signal: str) -> str:
    return f"{data_root.rstrip('/')}/packed/{signal}"


def _landed_paths(spark: SparkSession, data_root: str, signal: str, run_ts: dt.datetime) -> DataFrame:
    """Paths of the documents that landed on a run's day, whichever file holds them."""
    stamp = run_stamp(run_ts)
    day = f"year={stamp['year']}/month={stamp['month']}/day={stamp['day']}"
    folders = [f"{f(data_root, signal)}/{day}" for f in (signal_folder, packed_folder)]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], "file_path string")
    stored = spark.read.schema("file_path string").option("recursiveFileLookup", "true").json(folders)
    return stored.where(F.col("file_path").isNotNull())


def write_lines(docs: DataFrame, folder: str, parts: Sequence[str], order: Sequence[str], max_records_per_file: int = 100_000, rebalance: bool = True) -> int:
    """Append documents, one text each in the first column, as gzipped lines partitioned by ``parts``.

    ``order`` should bring documents of one zone together, which halves the files.
    Rows are rebalanced by folder, so adaptive execution splits a large day over several files.
    Documents that are stored by day already need no ``rebalance``: each task then writes the
    folders of its own rows, and no text is shuffled, which takes several times the disk of the files.
    Returns the documents written.
    """
    obs = Observation()
    rows = (docs.hint("rebalance", *parts) if rebalance else docs).sortWithinPartitions(*parts, *order)
    out = rows.select(docs.columns[0], *parts).observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("append").option("compression", "gzip").option("maxRecordsPerFile", max_records_per_file)
    with short_lived_shuffles(docs.sparkSession):
        writer.partitionBy(*parts).text(folder)
    return int(obs.get.get("rows", 0))


def land(stamped: DataFrame, data_root: str, run_ts: dt.datetime, signals=(SIGNAL_MIX, SIGNAL_FLOWS)) -> dict[str, int]:
    """Append stamped documents under their signal's ingestion-date folder.

    Nothing stored is replaced. Documents that are stored under the same stamp,
    zone and response id are skipped, so a rerun adds nothing.  A busy zone's
    documents are spread over several files.  Returns the documents added by signal.
    """
    parts = ["year", "month", "day", "ingestion_id"]
    added = {}
    for signal in signals:
        stored = _landed_paths(stamped.sparkSession, data_root, signal, run_ts)
        docs = stamped.where(F.col("signal") == signal).join(stored, "file_path", "left_anti")
        docs = docs.select("document", *parts, "file_path")
        added[signal] = write_lines(docs, signal_folder(data_root, signal), parts, ["file_path"])
    return added


def archive_rejected(triaged: Triage, data_root: str) -> int:
    """Keep rejected responses with their reason and untouched body (``raw``) under ``rejected/``.

    A response is archived once, whichever runs see it.  Returns the responses added.
    """
    rows = triaged.rejected.select("response_id", "run_id", "signal", "zone", "requested_at", "source_url", "status", "reason", F.col("body").alias("raw"))
    return sinks.append_new(rows, f"{data_root.rstrip('/')}/rejected", ["response_id"])


def read_rejected(spark: SparkSession, data_root: str) -> DataFrame:
    return spark.read.parquet(f"{data_root.rstrip('/')}/rejected")


def land_manifest(triaged: Triage, data_root: str) -> int:
    """Keep size, checksum and API version of accepted responses under ``manifest/``, each once."""
    return sinks.append_new(responses.ingestion_manifest(triaged), f"{data_root.rstrip('/')}/manifest", ["response_id"])


def read_manifest(spark: SparkSession, data_root: str) -> DataFrame:
    return spark.read.parquet(f"{data_root.rstrip('/')}/manifest")


def relative_path(path: Column) -> Column:
    """A scanned file's path from its ``bronze/`` folder on."""
    return F.regexp_extract(path, _RELATIVE, 1)


def folder_date(file_path: Column) -> Column:
    """The ingestion date encoded in a Bronze path's year=/month=/day= folders."""
    y = F.regexp_extract(file_path, _FOLDER_DATE, 1)
    m = F.regexp_extract(file_path, _FOLDER_DATE, 2)
    d = F.regexp_extract(file_path, _FOLDER_DATE, 3)
    return F.when(y != "", F.make_date(y.cast("int"), m.cast("int"), d.cast("int")))


def read_bronze(spark: SparkSession, data_root: str, signal: str) -> DataFrame:
    """Every stored document of one signal, with its path relative to the data root.

    Files are found recursively and parsed with the declared schema (no
    inference pass); a malformed document fails the scan.  ``.metadata.json``
    side files are dropped.  A missing folder gives an empty frame.
    """
    schema = DOCUMENT_BY_SIGNAL[signal]
    row_schema = DOCUMENT_ROW_BY_SIGNAL[signal]
    # Compacted files carry each document's original path in a file_path key.
    read_schema = T.StructType([T.StructField("file_path", T.StringType())] + schema.fields)
    folders = [f for f in (signal_folder(data_root, signal), packed_folder(data_root, signal)) if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], row_schema)
    raw = spark.read.schema(read_schema).option("recursiveFileLookup", "true").option("mode", "FAILFAST").json(folders)
    stored_path = relative_path(F.col("_metadata.file_path"))
    docs = in_small_tasks(raw.select(F.coalesce(F.col("file_path"), stored_path).alias("file_path"), *schema.fieldNames()), folders)
    return docs.where(~F.col("file_path").endswith(METADATA_SUFFIX))


def read_landing_report(spark: SparkSession, data_root: str, run_ts: dt.datetime, stamped: DataFrame) -> DataFrame:
    """What a landing wrote: the stamped rows whose documents are found in storage."""
    stored = _landed_paths(spark, data_root, SIGNAL_MIX, run_ts).unionByName(_landed_paths(spark, data_root, SIGNAL_FLOWS, run_ts))
    return stamped.join(stored, "file_path", "left_semi").select(*LANDING_REPORT)


def _lines(spark: SparkSession, data_root: str, signal: str, part: int = 0, parts: int = 1) -> DataFrame:
    """Every document of a store as one line of text that names its path, with its day.

    With ``parts``, only the files of the days that fall to ``part``; the others are not read.
    """
    folders = [f for f in (signal_folder(data_root, signal), packed_folder(data_root, signal)) if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], "value string, year string, month string, day string, file_path string, zone string")
    texts = spark.read.option("recursiveFileLookup", "true").text(folders)
    if parts > 1:
        day = F.regexp_extract("_metadata.file_path", _FOLDER_DATE, 0)
        texts = texts.where(F.pmod(F.xxhash64(day), F.lit(parts)) == part)
    lines = (
        texts.select(relative_path(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("text"))
        .where(F.trim(F.col("text")) != "")
    )
    keys = F.from_json("text", "file_path string, zone string")
    own = keys["file_path"]
    path = F.coalesce(own, F.col("path"))
    quoted = F.expr("substring(to_json(named_struct('p', file_path)), 6)")
    body = F.regexp_replace(F.col("text"), r"^\s*\{", "")
    empty = F.trim(body).startswith("}")
    key = F.concat(F.lit('{"file_path":'), F.regexp_replace(quoted, r"\}$", ""))
    line = F.when(own.isNotNull(), F.col("text")).otherwise(
        F.concat(key, F.when(empty, F.lit("")).otherwise(F.lit(",")), body)
    )
    return lines.withColumn("file_path", path).where(~F.col("file_path").endswith(METADATA_SUFFIX)).select(
        line.alias("value"),
        F.regexp_extract("file_path", _FOLDER_DATE, 1).alias("year"),
        F.regexp_extract("file_path", _FOLDER_DATE, 2).alias("month"),
        F.regexp_extract("file_path", _FOLDER_DATE, 3).alias("day"),
        "file_path",
        keys["zone"].alias("zone"),
    )


def compact(spark: SparkSession, data_root: str, target_root: str, signal: str, max_records_per_file: int = 100_000, part_bytes: int | None = None) -> None:
    """Pack a signal's Bronze files into few JSON-lines files under ``target_root``.

    Each document's text is kept byte for byte; only a leading
    ``file_path`` key with its original path is added, so scans of the
    compacted copy order revisions exactly as before.  Folders keep their
    ingestion dates; rows are rebalanced by folder, so adaptive execution
    splits a large day over several tasks and every folder ends up in a
    bounded number of files.  A store of more than ``part_bytes`` is packed some
    days at a time, since its texts take several times the room of their files
    while they are shuffled.  Documents that ``target_root`` has already are
    skipped, so a second call brings over what landed during the first.
    Nothing under ``data_root`` changes: the copy becomes current with
    :func:`switch_over`.
    """
    folders = [f for f in (signal_folder(data_root, signal), packed_folder(data_root, signal)) if path_exists(spark, f)]
    size = sum(stored_bytes(spark, f) for f in folders)
    parts = max(1, min(_MOST_PARTS, -(-size // (part_bytes or TASK_BYTES * spark.sparkContext.defaultParallelism))))
    if path_exists(spark, packed_folder(target_root, signal)) or path_exists(spark, signal_folder(target_root, signal)):
        # Paths are compared first, so that only documents to be copied are moved about.
        lines = _lines(spark, data_root, signal)
        missing = lines.select("file_path").join(_lines(spark, target_root, signal).select("file_path"), "file_path", "left_anti").persist()
        try:
            if missing.count():
                for part in range(parts):
                    _pack(_lines(spark, data_root, signal, part, parts).join(missing.distinct(), "file_path", "left_semi"), target_root, signal, max_records_per_file)
        finally:
            missing.unpersist()
    else:
        for part in range(parts):
            _pack(_lines(spark, data_root, signal, part, parts), target_root, signal, max_records_per_file)


def _pack(lines: DataFrame, target_root: str, signal: str, max_records_per_file: int) -> None:
    days = ["year", "month", "day"]
    write_lines(lines.select("value", *days, "zone", "file_path"), packed_folder(target_root, signal), days, ["zone", "file_path"], max_records_per_file)


def switch_over(spark: SparkSession, data_root: str, target_root: str, signals=(SIGNAL_MIX, SIGNAL_FLOWS)) -> int:
    """Make the compacted copy at ``target_root`` the store that runs, replays and streams of ``data_root`` use.

    What landed since the copy is brought over before the switch, so that no
    document is ever missing, and again after it, for landings that had begun
    by then.  Returns the new version.
    """
    source = active_root(spark, data_root)
    for signal in signals:
        compact(spark, source, target_root, signal)
    version = activate(spark, _pointer(data_root), target_root)
    for signal in signals:
        compact(spark, source, target_root, signal)
    return version


def _pointer(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/roots"


def active_root(spark: SparkSession, data_root: str) -> str:
    """The root that holds the Bronze store of ``data_root``: itself until a compaction switched over."""
    return current_root(spark, _pointer(data_root)) or data_root


def roots(spark: SparkSession, data_root: str) -> list[str]:
    """All roots that the store has had, oldest first."""
    pointer = _pointer(data_root)
    versions = range(1, current_version(spark, pointer) + 1)
    return [data_root, *(spark.read.text(f"{pointer}/v-{version:08d}").first()[0] for version in versions)]


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def activate(spark: SparkSession, pointer_dir: str, data_root: str) -> int:
    """Make ``data_root`` the current Bronze root behind ``pointer_dir``.

    Versions are files ``v-<n>`` created by an atomic rename, so a reader
    sees the old root or the new one, never a mix.  Returns the version.
    """
    version = current_version(spark, pointer_dir) + 1
    fs, tmp = _fs(spark, f"{pointer_dir.rstrip('/')}/_tmp-{version}")
    out = fs.create(tmp, True)
    out.write(bytearray(data_root.encode("utf-8")))
    out.close()
    _, final = _fs(spark, f"{pointer_dir.rstrip('/')}/v-{version:08d}")
    if not fs.rename(tmp, final):
        raise RuntimeError(f"another writer activated version {version} first")
    return version


def current_version(spark: SparkSession, pointer_dir: str) -> int:
    fs, p = _fs(spark, pointer_dir)
    if not fs.exists(p):
        return 0
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    versions = [int(n[2:]) for n in names if n.startswith("v-")]
    return max(versions, default=0)


def current_root(spark: SparkSession, pointer_dir: str) -> str | None:
    """The Bronze root named by the latest version behind ``pointer_dir``."""
    version = current_version(spark, pointer_dir)
    if version == 0:
        return None
    path = f"{pointer_dir.rstrip('/')}/v-{version:08d}"
    return spark.read.text(path).first()[0]
