"""Web archives (WARC) of individually compressed records that share a dictionary."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The leading skippable frame that holds the dictionary, by its magic number.
DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
#: An empty skippable frame. It is plain ASCII, so Spark's text writer can put
#: it after an archive, and readers of Zstandard streams pass over it.
SEPARATOR = (0x184D2A50).to_bytes(4, "little").decode() + "\0" * 4
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20


def _record(page_id: int | None, url: str | None, date: str, html: bytes, digest: str, refers_to: int | None) -> bytes:
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + (html if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary built from an archive's first records; none if they are too few to learn from."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _sample(records: Iterator[bytes], size: int) -> list[bytes]:
    """The next records, up to about ``size`` bytes."""
    taken, held = [], 0
    while held < size and (record := next(records, None)):
        taken.append(record)
        held += len(record)
    return taken


def _archives(date: str, level: int, archive_bytes: int):
    """Whole archives, one a row: a dictionary from the first records, then these and more up to the size wanted."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(r["page_id"], r["url"], date, r["html"], r["digest"], r["refers_to"]) for b in batches for part in range(0, len(b), 256) for r in b.slice(part, 256).to_pylist())
        while first := _sample(records, min(SAMPLE_BYTES, archive_bytes)):
            shared = _dictionary(first)
            compress = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True).compress
            archive = bytearray()
            if shared:
                data = shared.as_bytes()
                archive += DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data
            for record in first:
                archive += compress(record)
            while len(archive) < archive_bytes and (record := next(records, None)):
                archive += compress(record)
            yield pa.RecordBatch.from_arrays([pa.array([bytes(archive)], pa.binary())], names=["archive"])

    return write


def plan_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Which record each page becomes: ``refers_to`` is null for a response.

    Of pages with equal content of ``least_bytes`` or more, the one with the
    largest id is stored, and the others refer to it. Rows that repeat that id
    are all stored. Null content is empty; a page without an id is stored.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    stored = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(F.col("page_id") != F.col("largest"), F.col("largest"))
    return rows.join(stored, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))


def write_archives(records: DataFrame, folder: str, date: str, level: int = 3, archive_bytes: int = 64 << 20) -> None:
    """Write planned records to ``folder`` as ``.warc.zst`` archives, each with a dictionary of its own.

    An archive is closed once it holds ``archive_bytes``, so that a reader can take
    it whole; its last record may take it beyond that.
    Spark's own writer puts the bytes in place, so failed tasks leave nothing
    behind and any file system that Spark knows will do.
    """
    archives = records.mapInArrow(_archives(date, level, archive_bytes), "archive binary")
    writer = archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
    writer.option("lineSep", SEPARATOR).option("compression", "none").text(folder)
    jvm, hadoop = records.sparkSession._jvm, records.sparkSession._jsc.hadoopConfiguration()
    files = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(hadoop)
    for status in files.listStatus(jvm.org.apache.hadoop.fs.Path(folder)):
        path = status.getPath()
        if path.getName().endswith(".txt"):
            files.rename(path, jvm.org.apache.hadoop.fs.Path(path.getParent(), path.getName()[:-4] + ".warc.zst"))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive."""
    shared = None
    if content[:4] == DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(content[8 : 8 + int.from_bytes(content[4:8], "little")])
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(content, read_across_frames=True), 1 << 20)
    while line := reader.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := reader.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, reader.read(int(headers["content-length"]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    number = lambda name: int(digits) if (digits := name.strip("<>").rpartition(":")[2]) else None
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for headers, block in parse_archive(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                revisit = headers["warc-type"] == "revisit"
                rows.append({"page_id": number(headers["warc-record-id"]), "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"], "refers_to": number(headers["warc-refers-to"]) if revisit else None, "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"), "payload_bytes": length, "payload": None if revisit else payload})
                size += len(block)
                if size >= SAMPLE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``; a revisit has no ``payload`` of its own, only its digest and length."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content")
    return files.mapInArrow(_read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
