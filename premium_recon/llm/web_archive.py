"""Web archives (WARC files): writing captures, and reading them back whole.

A record longer than a limit is stored as segments: the first one, then
continuation records that name it, each with its number, the last one with the
total length. Payloads that are equal are stored once; other captures of them
are `revisit` records that refer to the stored one.

Files are written and opened by Spark, so any storage works that Spark can use.
A file is parsed by one task, which is why the writer bounds the size of
records and the number of records in a file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a record's content before it is continued in another record.
SEGMENT_BYTES = 1 << 16
#: Bytes of a chunk in chunked transfer framing.
CHUNK_BYTES = 1 << 14
#: With SEGMENT_BYTES this bounds a file to 1 GB before compression.
FILE_RECORDS = 1 << 14

RECORDS = "record_id string, record_type string, uri string, refers_to string, digest string, origin string, number int, total long, content binary"
CAPTURES = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as archives label payloads."""
    code = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(code, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def pieces(data: Column, size: int) -> Column:
    """Binary data cut into pieces of `size` bytes; none if it is empty."""
    starts = F.when(F.octet_length(data) > 0, F.sequence(F.lit(1), F.octet_length(data), F.lit(size))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.substring(data, at, F.lit(size)))


def chunked(payload: Column) -> Column:
    """A payload in chunked transfer framing."""
    text = F.transform(pieces(payload, CHUNK_BYTES), lambda x: F.concat(F.hex(F.octet_length(x)), F.lit("\r\n"), x.cast("string"), F.lit("\r\n")))
    return F.concat(F.array_join(text, ""), F.lit("0\r\n\r\n"))


def header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null. Control characters are left out, as they would end the line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", ""), F.lit("\r\n")), F.lit(""))


def plan_captures(captures: DataFrame, least_bytes: int) -> DataFrame:
    """(id, digest, length, refers_to) of each capture: which are stored and which refer to an equal one."""
    digest = F.struct(payload_digest(F.col("payload")).alias("digest"), F.octet_length("payload").cast("long").alias("length"))
    known = captures.select("id", digest.alias("x")).groupBy("id").agg(F.max("x").alias("x")).select("id", "x.*")
    stored = known.where(F.col("length") >= least_bytes).groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    # Only payloads that occur several times are joined, and that side has one row for each.
    known = known.join(stored.drop("n"), "digest", "left")
    return known.select("id", "digest", "length", F.when(F.col("stored") != F.col("id"), F.col("stored")).alias("refers_to"))


def write_archives(captures: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write captures (id, url, payload as text or binary) as compressed archives in a new folder.

    Of captures with equal payloads of `least_bytes` or more, the one with the
    largest id is stored and the others refer to it. A null payload counts as
    an empty one, a null url is left out. Rows without an id aren't written;
    of rows with the same id one is, with the payload of the largest digest.
    Other columns are ignored.
    """
    captures = captures.where("id is not null").select("id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    keys = ["id", "digest"]
    rows = captures.withColumn("digest", payload_digest(F.col("payload"))).join(plan_captures(captures, least_bytes), keys).dropDuplicates(keys)
    revisit = F.col("refers_to").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:capture:"), c.cast("string"), F.lit(">"))
    status = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n")
    content = F.when(revisit, F.concat(status, F.lit("Content-Length: "), F.col("length").cast("string"), F.lit("\r\n\r\n"))).otherwise(
        F.concat(status, F.lit("Transfer-Encoding: chunked\r\n\r\n"), chunked(F.col("payload")))
    )
    rows = rows.select("id", "url", "digest", "refers_to", content.cast("binary").alias("content"))
    parts = rows.select("*", F.octet_length("content").alias("total"), F.posexplode(pieces(F.col("content"), SEGMENT_BYTES)).alias("at", "part"))
    first, several = F.col("at") == 0, F.col("total") > SEGMENT_BYTES
    last = (F.col("at") + 1) * SEGMENT_BYTES >= F.col("total")
    number = (F.col("at") + 1).cast("string")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(~first, F.lit("continuation")).when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", F.when(first, name(F.col("id"))).otherwise(name(F.concat_ws(":", F.col("id").cast("string"), number)))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Refers-To", F.when(first & revisit, name(F.col("refers_to")))),
        header("WARC-Profile", F.when(first & revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        header("WARC-Segment-Number", F.when(several, number)),
        header("WARC-Segment-Origin-ID", F.when(~first, name(F.col("id")))),
        header("WARC-Segment-Total-Length", F.when(several & last, F.col("total"))),
        header("Content-Type", F.when(first, F.lit("application/http;msgtype=response"))),
        header("Content-Length", F.octet_length("part")),
        F.lit("\r\n"),
        F.col("part").cast("string"),
    )
    # Every record ends with two line breaks, which the text writer puts after each row.
    writer = parts.select(record.alias("record")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(folder)


class Inflated(io.RawIOBase):
    """Uncompressed data of gzip members, up to where they can be read."""

    def __init__(self, data: bytes):
        self.source = gzip.GzipFile(fileobj=io.BytesIO(data))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self.source.read1(len(buffer))
        except (EOFError, OSError, zlib.error):
            return 0
        buffer[: len(data)] = data
        return len(data)


def read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def whole_number(text: str | None) -> int | None:
    """A header's number, or null if it is missing or damaged."""
    return int(text) if text and text.isascii() and text.isdigit() and len(text) < 19 else None


def file_records(data: bytes) -> Iterator[tuple]:
    """The response, revisit and continuation records of an archive, compressed or not, in RECORDS' order.

    The last record of a file that is cut off has what is left of its content.
    """
    stream = io.BufferedReader(Inflated(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        h = read_headers(stream)
        content = stream.read(whole_number(h.get("content-length")) or 0)
        kind = h.get("warc-type")
        if kind in ("response", "revisit", "continuation"):
            number, total = (whole_number(h.get(f"warc-segment-{name}")) for name in ("number", "total-length"))
            own = h.get("warc-record-id")
            yield (
                own, kind, h.get("warc-target-uri"), h.get("warc-refers-to"), h.get("warc-payload-digest"),
                h.get("warc-segment-origin-id", own) if number else None, number, total, content,
            )


def parse_files(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
    """Records of archive files: those that are segments of a longer one, or all others."""
    schema = record_schema()
    for batch in batches:
        for data in batch.column("content"):
            rows, size = [], 0
            for row in file_records(data.as_buffer().to_pybytes()):
                if (row[5] is not None) == segmented:
                    rows.append(row)
                    size += len(row[-1])
                if size > 1 << 23 or len(rows) == 1 << 12:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def record_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in RECORDS.split(", "))])


def join_segments(records: DataFrame) -> DataFrame:
    """One record for each origin, its segments joined in order; `problem` says what is missing.

    A group holds the segments of one record, so it is as large as that
    record. A segment that was stored twice counts once.
    """
    first = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    joined = records.groupBy(F.col("origin").alias("record_id")).agg(
        *[first(c) for c in ("record_type", "uri", "refers_to", "digest")],
        F.max("total").alias("total"),
        F.array_sort(F.collect_set(F.struct("number", "content"))).alias("parts"),
    )
    content = F.array_join(F.transform("parts", lambda x: x.content.cast("string")), "").cast("binary")
    joined = joined.select("*", content.alias("content"))
    numbers = F.transform("parts", lambda x: x.number)
    problem = (
        F.when(F.col("total").isNull() | (numbers != F.sequence(F.lit(1), F.size("parts"))), F.lit("segments missing"))
        .when(F.octet_length("content") != F.col("total"), F.lit("wrong total length"))
    )
    return joined.select("record_id", "record_type", "uri", "refers_to", "digest", "content", problem.alias("problem"))


def unframe(body: bytes) -> tuple[bytes, str | None]:
    """The data of a body in chunked transfer framing, and what is wrong with it."""
    at, out = 0, []
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at : max(end, at)].partition(b";")[0], 16)
        except ValueError:
            return b"".join(out), "broken chunk"
        at = end + 2
        if size == 0:
            return b"".join(out), None
        if size < 0 or at + size > len(body):
            return b"".join(out), "broken chunk"
        out.append(body[at : at + size])
        at += size + 2


def decode(content: bytes, kind: str | None, digest: str | None) -> tuple[bytes | None, int | None, str | None, str | None]:
    """Payload, its length and digest, and a problem, of a record's content."""
    stream = io.BytesIO(content)
    stream.readline()
    h = read_headers(stream)
    digest = digest and digest.removeprefix("sha1:")
    if kind == "revisit":
        return None, whole_number(h.get("content-length")), digest, None
    payload, problem = stream.read(), None
    if h.get("transfer-encoding", "").lower() == "chunked":
        payload, problem = unframe(payload)
    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return payload, len(payload), found, problem or ("wrong digest" if digest and digest != found else None)


def decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """CAPTURES from whole records."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            columns = {c: part.column(c).to_pylist() for c in ("content", "record_type", "digest", "problem")}
            rows = [decode(*row) for row in zip(columns["content"], columns["record_type"], columns["digest"], strict=True)]
            payload, length, digest, problem = zip(*rows, strict=True)
            problem = [a or b for a, b in zip(columns["problem"], problem, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("record_id", "record_type", "uri", "refers_to")), pa.array(digest, pa.string()), pa.array(length, pa.int64()), pa.array(payload, pa.binary()), pa.array(problem, pa.string())],
                ["record_id", "record_type", "uri", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"],
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in a folder of archives: record_id, record_type (response or revisit), uri, refers_to, payload_digest, payload_bytes, payload, problem.

    Segments are put together and chunked framing is removed. The digest is
    computed from the payload; a revisit has none of its own, so its digest
    and length are those it was stored with. A record that is damaged is
    returned as far as it can be read, and `problem` says what is wrong:
    segments missing, wrong total length, broken chunk or wrong digest.

    The files are opened twice, so that only segmented records are shuffled.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    whole, split = (files.mapInArrow(lambda batches, s=segmented: parse_files(batches, s), RECORDS) for segmented in (False, True))
    whole = whole.where("record_type <> 'continuation'").select("record_id", "record_type", "uri", "refers_to", "digest", "content", F.lit(None).cast("string").alias("problem"))
    return whole.unionByName(join_segments(split)).mapInArrow(decode_records, CAPTURES)
