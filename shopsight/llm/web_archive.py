"""Writes pages to WARC archives and reads archives back.

Archives are ordinary gzip-compressed WARC 1.1 files of bounded size, written and
read through Spark, so any store that Spark reaches will do.  A payload that has
been stored already is recorded as a revisit of it.  Large records are cut into
segments; the reader groups continuation records by the record they continue,
puts them in the order of their segment numbers, checks the total length and
undoes the chunked transfer framing.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import read_table, written
from shopsight.sources.workspace import run_folder

#: Bytes of one record's block, and records in one file: no file holds more than 256 MB.
SEGMENT_BYTES, FILE_RECORDS = 128 << 10, 2_048
#: Payloads under this size are stored again each time.
LEAST_REVISIT = 0
CHUNK_BYTES = 64 << 10
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

RECORDS = ("record_id string, type string, url string, refers_to string, digest string, origin string, "
           "segment int, total long, payload_bytes long, payload binary")


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: each 5 hexadecimal digits are 4 letters."""
    number = lambda group: F.conv(F.substring(F.sha1(payload), 5 * group + 1, 5), 16, 10).cast("int")
    letter = lambda n, shift: F.substr(F.lit(BASE32), F.shiftright(n, shift).bitwiseAND(31) + 1, F.lit(1))
    return F.concat(*(letter(number(group), shift) for group in range(8) for shift in (15, 10, 5, 0)))


def _parts(value: str, size: int) -> str:
    """SQL for an array of (number, part) with parts of ``size`` bytes."""
    return (f"transform(sequence(0, greatest(octet_length({value}) - 1, 0) div {size}), "
            f"i -> struct(i as number, substring({value}, i * {size} + 1, {size}) as part))")


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record for each row of (page_id, url, html) to new archives in ``path``.

    Of pages with the same payload, the one with the largest page_id is stored and
    the others refer to it; rows that repeat that page_id are all stored.  NULL
    html is an empty payload, a NULL url an empty one.
    """
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", sha1_base32(F.col("payload")))
    stored = (pages.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = (pages.join(written(stored, "web-archive"), "digest", "left")
             .withColumn("revisit", F.expr("stored_id is not null and not page_id <=> stored_id")))
    line = F.lit("\r\n")
    chunks = F.expr(f"array_join(transform(filter({_parts('payload', CHUNK_BYTES)}, c -> octet_length(c.part) > 0), "
                    "c -> concat(lower(hex(octet_length(c.part))), '\\r\\n', cast(c.part as string), '\\r\\n')), '')")
    length = F.octet_length("payload").cast("string")
    block = F.when(F.col("revisit"), F.concat(F.lit(f"{HTTP}Content-Length: "), length, line, line)).otherwise(
        F.concat(F.lit(f"{HTTP}Transfer-Encoding: chunked\r\n\r\n"), chunks, F.lit("0\r\n\r\n")))
    name = lambda page_id, row: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")),
                                         *([F.lit(":"), row] if row is not None else []), F.lit(">"))
    # the row's number tells repeated pages apart
    records = pages.select(
        "url", "digest", "revisit", name(F.col("stored_id"), None).alias("refers_to"), block.cast("binary").alias("block"),
        name(F.col("page_id"), F.monotonically_increasing_id().cast("string")).alias("record_id"))
    records = records.withColumn("length", F.octet_length("block")).withColumn(
        "last", F.expr(f"greatest(length - 1, 0) div {SEGMENT_BYTES}")).withColumn(
        "segment", F.explode(F.expr(_parts("block", SEGMENT_BYTES))))
    first = F.col("segment.number") == 0
    field = lambda key, value: F.concat(F.lit(f"{key}: "), value, line)
    only = lambda condition, value: F.when(condition, value).otherwise("")
    number = F.col("segment.number").cast("string")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.when(first, F.col("record_id")).otherwise(
            F.concat(F.expr("left(record_id, length(record_id) - 1)"), F.lit("/"), number, F.lit(">")))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url")),
        only(first, field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))),
        only(first & F.col("revisit"), F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To", F.col("refers_to")))),
        only(F.col("last") > 0, field("WARC-Segment-Number", (F.col("segment.number") + 1).cast("string"))),
        only(~first, field("WARC-Segment-Origin-ID", F.col("record_id"))),
        only(~first & (F.col("segment.number") == F.col("last")),
             field("WARC-Segment-Total-Length", F.col("length").cast("string"))),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length("segment.part").cast("string")), line)
    # the end of a record is the separator between the writer's lines
    (records.select(F.concat(header, F.col("segment.part").cast("string"))).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def http_payload(block: bytes) -> tuple[int, bytes]:
    """(length, body) of an HTTP response; the stated length where a revisit leaves the body out."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        parts, at = [], 0
        while True:
            end = body.index(b"\r\n", at)
            size = int(body[at:end].partition(b";")[0], 16)
            if not size:
                break
            parts.append(body[end + 2:end + 2 + size])
            if len(parts[-1]) < size:
                raise ValueError("a chunk is cut off")
            at = end + 4 + size
        body = b"".join(parts)
    return int(fields.get(b"content-length", len(body))), body


def archive_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of an unpacked archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        block = data[end + 4:end + 4 + int(fields["content-length"])]
        at = end + 8 + len(block)
        yield fields, block


def _records(segmented: bool):
    """Reads whole archives; yields either complete records, their payload decoded, or raw segments."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()),
                            ("refers_to", pa.string()), ("digest", pa.string()), ("origin", pa.string()),
                            ("segment", pa.int32()), ("total", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in archive_records(gzip.decompress(content.as_py())):
                    if ("warc-segment-number" in fields) != segmented or "http" not in fields.get("content-type", ""):
                        continue
                    length, payload = (len(block), block) if segmented else http_payload(block)
                    number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
                                 fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
                                 fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                                 number and int(number), total and int(total), length, payload))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(schema), schema.types)], schema.names)
    return read


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [http_payload(block.as_py()) for block in batch["payload"]]
        new = {"payload_bytes": pa.array([n for n, _ in found], pa.int64()),
               "payload": pa.array([body for _, body in found], pa.binary())}
        yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(batch.schema.names, batch.columns)],
                                         batch.schema.names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """record_id, type, url, refers_to, digest, payload_bytes and payload of every HTTP record in ``path``.

    Records in segments are put together; the job fails if one lacks a segment or
    its length is not the stated total.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    whole = files.mapInArrow(_records(False), RECORDS)
    segments = files.mapInArrow(_records(True), RECORDS)
    first = lambda name: F.first(name, ignorenulls=True).alias(name)
    named = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    joined = segments.groupBy("origin").agg(
        *(named(n) for n in ("record_id", "type", "url", "refers_to", "digest")), first("total"),
        F.array_sort(F.collect_list(F.struct("segment", "payload"))).alias("parts"))
    complete = F.expr("size(parts) = parts[size(parts) - 1].segment"
                      " and total = aggregate(parts, 0L, (n, p) -> n + octet_length(p.payload))")
    joined = joined.withColumn("payload", F.when(complete, F.expr(
        "cast(array_join(transform(parts, p -> cast(p.payload as string)), '') as binary)")).otherwise(
        F.raise_error(F.concat(F.lit("incomplete record "), F.col("origin"))).cast("binary")))
    columns = ["record_id", "type", "url", "refers_to", "digest", "payload_bytes", "payload"]
    joined = joined.withColumn("payload_bytes", F.lit(0).cast("long")).select(columns)
    return whole.select(columns).union(joined.mapInArrow(_decoded, joined.schema))


def run_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all ``pages``, reads the archives back and describes each page's record."""
    path = run_folder(spark, "web-archive")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path)
    page_id = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)", 1).try_cast("long")
    revisit = F.col("type") == "revisit"
    # a stored payload is digested anew, a revisit has only its record's digest
    digest = F.when(revisit, F.expr("substring(digest, 6)")).otherwise(sha1_base32(F.col("payload")))
    return records.select(page_id("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                          F.col("type").alias("record_type"), page_id("refers_to").alias("refers_to"))
