"""Convert legacy ARC web archives to WARC, with repeated payloads stored once.

ARC files open with a version block that names the fields of all later header lines; each record
declares its length.  The converter reads them by those rules and gives every record what WARC
asks for: an identifier, an ISO timestamp, a type and a payload digest.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
ARC_ROW = "target string, ip string, date string, media_type string, head binary, payload binary, digest string, record_id string"
WARC_ROW = "record_id string, record_type string, target string, date string, digest string, refers_to string, payload binary"


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as WARC digests are written."""
    return b32encode(sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header lines and payload; a block without a status line is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head, payload


def arc_records(name: str, data: bytes) -> Iterator[tuple]:
    """Records of an ARC file of either version, as ``ARC_ROW``.  Text outside records is skipped."""
    fields, at = [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Archive-length"], 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        values = data[at:end].strip().split(b" ")
        if len(values) < 5 or not values[-1].isdigit():
            at = end + 1
            continue
        block = data[end + 1:end + 1 + int(values[-1])]
        if values[0].startswith(b"filedesc://"):
            lines = block.split(b"\n")
            if len(lines) > 1 and lines[1].strip():
                fields = lines[1].split()
        else:
            extra = max(0, len(values) - len(fields))  # spaces in the address
            row = dict(zip(fields, [b" ".join(values[:extra + 1]), *values[extra + 1:]]))
            text = lambda field: row.get(field, b"").decode("utf-8", "replace")
            head, payload = split_http(block)
            day = (text(b"Archive-date") + "00000101000000"[len(row.get(b"Archive-date", b"")):])[:14]
            date = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:]}Z"
            key = sha1(f"{name.rsplit('/', 1)[-1]} {at} {row[b'URL']} {date}".encode()).hexdigest()
            record_id = f"<urn:uuid:{key[:8]}-{key[8:12]}-5{key[13:16]}-8{key[17:20]}-{key[20:32]}>"
            yield text(b"URL"), text(b"IP-address"), date, text(b"Content-type"), head, payload, digest_of(payload), record_id
        at = end + 1 + int(values[-1])


def warc_records(name: str, data: bytes) -> Iterator[tuple]:
    """Records of a WARC file, as ``WARC_ROW``; digests are taken from the payloads that are there."""
    at = data.find(b"WARC/")
    while 0 <= at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        row = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(row["content-length"])
        payload = split_http(data[end + 4:end + 4 + size])[1]
        kind = row["warc-type"]
        digest = row.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else digest_of(payload)
        yield row["warc-record-id"], kind, row.get("warc-target-uri"), row["warc-date"], digest, row.get("warc-refers-to"), payload
        at = end + 4 + size + 4


def read_archives(spark: SparkSession, path: str, parse: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    """The records of all archives in a folder, plain or gzipped; one task reads an archive at a time."""
    import pyarrow as pa

    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for name, data in zip(batch["path"].to_pylist(), batch["content"]):
                data = data.as_py()
                part, size = [], 0
                for row in parse(name, gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    part.append(row)
                    size += len(row[-1]) + len(row[5] or "")
                    if size > 1 << 22:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
                        part, size = [], 0
                if part:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, schema)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Write the records of the ARC files in ``arc_path`` to gzipped WARC files in ``warc_path``.

    Of records with equal payloads the latest is a response and the others are revisits that refer
    to it, without the payload.  Identifiers follow from archive, offset, address and date, so a
    repeated task writes the same records.
    """
    records = read_archives(spark, arc_path, arc_records, ARC_ROW)
    # The archives are read once for the digests alone, so that payloads are shuffled only once.
    latest = records.groupBy("digest").agg(F.max(F.struct("date", "target", "record_id")).alias("kept"))
    rows = records.join(latest, "digest")
    again = F.col("record_id") != F.col("kept.record_id")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.length("head") > 0
    block = F.concat(F.when(http, F.concat(F.col("head").cast("string"), F.lit("\r\n\r\n"))).otherwise(""),
                     F.when(again, "").otherwise(F.col("payload").cast("string")))
    record = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("target")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(line("WARC-Refers-To", F.col("kept.record_id")), line("WARC-Refers-To-Target-URI", F.col("kept.target")),
                               line("WARC-Refers-To-Date", F.col("kept.date")), line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        line("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("media_type"))),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), "block")
    # Two line ends close a record, which makes them the separator of a text file.
    (rows.withColumn("block", block).select(record.alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, with the address and size of the full payload also for revisits.

    record_id, record_type, target, date, digest, payload_bytes, refers_to (the response's target).
    """
    rows = read_archives(spark, path, warc_records, WARC_ROW).withColumn("size", F.octet_length("payload").cast("long")).drop("payload")
    full = rows.where("record_type <> 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("target").alias("at"),
                                                         F.col("size").alias("full_size"))
    return rows.join(full, "refers_to", "left").select(
        "record_id", "record_type", "target", "date", "digest", F.coalesce("full_size", "size").alias("payload_bytes"),
        F.col("at").alias("refers_to"))
