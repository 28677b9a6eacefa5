"""Conversion of legacy ARC archives to WARC, and reading of WARC.

An ARC file starts with a block that states its version; version 1 headers have
five fields, version 2 headers ten, and the last is the length of what follows.
Records are taken by these declared lengths.  The converter gives each one a
WARC type, identifier, timestamp and payload digest.  Captures with equal
payloads are stored once: the one of highest rank is the response, the others
refer to it.

Archives are read as whole files, one a task at least, and written by Spark's
text writer, so any storage that Spark reaches will do; keep a file's size
within a task's memory.  Defined results: lines that are no header are skipped;
an empty payload is a payload like any other; a capture that occurs more than once
keeps its record, with the same identifier, each time; an archive without records gives
no rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Fields of a record's header line after the address, by version of the archive.
ARC_FIELDS = {
    "1": ("ip", "date", "content_type", "length"),
    "2": ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
RECORD_COLUMNS = ("url string, ip string, date string, content_type string, http_head string, payload_digest string, "
                  "payload_bytes bigint, block binary")
WARC_COLUMNS = ("record_id string, record_type string, refers_to_id string, url string, date string, http_head string, "
                "payload_digest string, payload_bytes bigint, payload binary")
#: Writer options for archives: gzip at its fastest level, which takes a third of the time for somewhat larger files.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
#: Bytes of records that leave a reader at once.
BATCH_BYTES = 8_000_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[str, bytes]:
    """Head and payload of an HTTP response; a block of another kind is all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("utf-8", "replace"), payload


def arc_records(file: io.BufferedIOBase) -> Iterator[dict]:
    fields = ARC_FIELDS["1"]
    while line := file.readline():
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields))
        if line.startswith(b"filedesc://"):
            parts = line.decode("utf-8", "replace").split()
            fields = ARC_FIELDS.get(file.read(int(parts[-1])).split(b" ", 1)[0].decode(), fields)
            continue
        if len(parts) != len(fields) + 1 or not parts[-1].isdigit():
            continue
        block = file.read(int(parts[-1]))
        head, payload = split_http(block)
        yield {"url": parts[0], **{k: v for k, v in zip(fields, parts[1:]) if k in ("ip", "date", "content_type")},
               "http_head": head, "payload_digest": payload_digest(payload), "payload_bytes": len(payload), "block": block}


def warc_records(file: io.BufferedIOBase) -> Iterator[dict]:
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        named = {}
        while (line := file.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.lower()] = value.strip()
        head, payload = split_http(file.read(int(named.get("content-length", 0))))
        whole = named.get("warc-type") != "revisit"
        yield {"record_id": named.get("warc-record-id"), "record_type": named.get("warc-type"),
               "refers_to_id": named.get("warc-refers-to"), "url": named.get("warc-target-uri"), "date": named.get("warc-date"),
               "http_head": head,
               "payload_digest": payload_digest(payload) if whole else named.get("warc-payload-digest", "").removeprefix("sha1:"),
               "payload_bytes": len(payload) if whole else int(named.get("x-payload-length", 0)),
               "payload": payload if whole else None}


def read_archives(spark: SparkSession, path: str, records: Callable, columns: str, wanted: list[str] | None = None) -> DataFrame:
    """Records of all archives in a folder, plain or gzipped; ``wanted`` keeps large columns from leaving the reader."""
    schema = spark.createDataFrame([], columns).select(*(wanted or ["*"])).schema

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = io.BytesIO(content.as_py())
                rows, size = [], 0
                for record in records(gzip.GzipFile(fileobj=data) if data.getbuffer()[:2] == b"\x1f\x8b" else data):
                    rows.append({name: record[name] for name in schema.names})
                    size += record["payload_bytes"] + 1000
                    if size > BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                yield as_batch(rows)

    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema])

    def as_batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str, wanted: list[str] | None = None) -> DataFrame:
    return read_archives(spark, path, arc_records, RECORD_COLUMNS, wanted)


def read_warc(spark: SparkSession, path: str, wanted: list[str] | None = None) -> DataFrame:
    return read_archives(spark, path, warc_records, WARC_COLUMNS, wanted)


def record_id(rank: Column) -> Column:
    """An identifier that follows from the capture, so converting again gives the same."""
    h = F.md5(F.concat_ws(" ", "url", "date", "payload_digest", rank.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, rank: Column, least_bytes: int = 0) -> None:
    """Write the records of ARC archives as WARC archives.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one
    with the highest ``rank`` (an expression over the ARC columns) is kept whole.
    The archives are read twice: first only for the digests, so payloads are
    not shuffled to find repeats unless the table of repeats is itself large.
    """
    seen = read_arc(spark, arc_path, ["url", "date", "http_head", "payload_digest", "payload_bytes"])
    kept = (seen.where(F.col("payload_bytes") >= least_bytes)
            .select("payload_digest", F.struct(rank.alias("rank"), record_id(rank).alias("id")).alias("capture"))
            .groupBy("payload_digest").agg(F.max("capture").alias("kept"), F.count("*").alias("n"))
            .where("n > 1").select("payload_digest", F.col("kept.id").alias("kept_id")))
    repeats = stored(kept, "repeated-payloads")
    records = read_arc(spark, arc_path).withColumn("id", record_id(rank)).join(repeats, "payload_digest", "left")
    revisit = F.col("kept_id").isNotNull() & (F.col("kept_id") != F.col("id"))
    http = F.col("http_head") != ""
    head = F.concat(F.col("http_head"), F.lit("\r\n\r\n")).cast("binary")
    block = F.when(revisit, F.when(http, head).otherwise(F.lit(b""))).otherwise(F.col("block"))
    named = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), "id"),
        F.concat(F.lit("WARC-Date: "), F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*", "$1-$2-$3T$4:$5:$6Z")),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), "kept_id")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), F.lit("\r\n"))
    # The writer adds the last line break of each record.
    record = F.concat(named.cast("binary"), block, F.lit(b"\r\n\r"))
    records.select(record.cast("string")).write.options(**GZIP).text(warc_path)
