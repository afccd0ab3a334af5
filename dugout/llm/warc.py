"""Web archives (WARC): writing pages as records, and reading damaged archives.

Archives are written through Spark's own file writer, so they can go to any
store that Spark writes to, and read back as whole files. Each record is written
as one gzip member; archives with many records in a member are read as well. The
reader checks every record; where a check fails it looks for the next member or
version line that holds a valid record, inside a member's content too, goes on
from there, and reports what lies in between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.session import new_run_dir
from dugout.tables import read_table

# Equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 100

# Payload bytes that one archive file holds, on average. A reader holds one file at a time.
FILE_BYTES = 64_000_000

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = b"WARC/1."
LINE, BLANK = b"\r\n", b"\r\n\r\n"
DAMAGED, CUT_OFF = "damaged gzip member", "gzip member cut off"

# An empty gzip member, which Spark's text writer puts after each record's member.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)

RECORD_SCHEMA = (
    "file string, offset long, length long, problem string, "
    "headers map<string,string>, payload binary"
)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload`` (text), its size and SHA-256, and ``refers_to``.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, all but the one with
    the smallest ``page_id`` refer to that page; ``refers_to`` is null elsewhere.
    A null page counts as empty.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    repeated = (
        sized.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = sized.join(repeated, F.col("payload_digest") == F.col("digest"), "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return joined.select(*sized.columns, refers.alias("refers_to"))


def record_text(marked: DataFrame) -> Column:
    """One uncompressed WARC record: a response, or a revisit without its payload."""
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]+", "%20")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    is_revisit = F.col("refers_to").isNotNull()
    block = F.when(is_revisit, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))


@F.pandas_udf(T.BinaryType())
def gzip_member(records: pd.Series) -> pd.Series:
    return records.map(lambda r: gzip.compress(r.encode("utf-8", "surrogatepass"), 6, mtime=0))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each page (page_id, url, html) into archives in ``folder``."""
    marked = mark_revisits(pages)
    size = pages.agg(F.avg(F.octet_length("html")).alias("mean")).first()["mean"] or 0
    member = gzip_member(record_text(marked)).cast("string")
    (
        marked.select(member.alias("value"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (size + 500))))
        .text(folder)
    )


def payload_digest(headers: dict[str, str]) -> str | None:
    """The SHA-256 that a record's own payload must have, if its headers name one."""
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    return digest if kind == "sha256" and headers.get("warc-type") != "revisit" else None


def parse_record(data: bytes, start: int) -> tuple[int, dict[str, str], bytes]:
    """End, headers and payload of the record at ``start``; ``ValueError`` if it is damaged."""
    head_end = data.find(BLANK, start)
    if not data.startswith(VERSION_LINE, start) or head_end < 0:
        raise ValueError("no record header")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    body = head_end + len(BLANK)
    end = body + int(headers["content-length"])
    if data[end : end + len(BLANK)] != BLANK:
        raise ValueError("wrong content length")
    payload = data[body:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK)[2]
    digest = payload_digest(headers)
    if digest is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("wrong payload digest")
    return end + len(BLANK), headers, payload


def unzip_member(data: bytes, start: int, step: int = 1 << 16) -> tuple[int, bytes, str | None]:
    """End, content and problem of the gzip member at ``start``.

    A damaged member ends at the byte that can't be unzipped; its content is what came before.
    """
    unzip, parts, at = zlib.decompressobj(31), [], start
    while not unzip.eof and at < len(data):
        before = unzip.copy()
        try:
            parts.append(unzip.decompress(data[at : at + step]))
        except zlib.error:
            if step == 1:
                return at, b"".join(parts), DAMAGED
            # A failed call returns nothing, so this piece is taken again byte by byte.
            unzip, step = before, 1
            continue
        at += step
    end = min(at, len(data)) - len(unzip.unused_data)
    return end, b"".join(parts), None if unzip.eof else CUT_OFF


def records_in(content: bytes) -> Iterator[tuple[str | None, dict[str, str], bytes]]:
    """Problem, headers and payload of each record and each gap in a member's content."""
    at, problem = 0, None
    while at < len(content):
        try:
            end, headers, payload = parse_record(content, at)
        except ValueError as error:
            problem = problem or str(error)
            at = content.find(VERSION_LINE, at + 1)
            if at < 0:
                break
            continue
        if problem is not None:
            yield problem, {}, b""
            problem = None
        yield None, headers, payload
        at = end
    if problem is not None:
        yield problem, {}, b""


def scan_archive(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Offset, length, problem, headers and payload of each record and each gap.

    A gap has a problem and, but for the cases below, neither headers nor payload; it
    ends where the next valid record begins. Records and gaps inside one gzip member share its offset and length.

    A damaged member gives the records that can still be read, and a gap from its start
    to the next valid record after it. Where its bytes are wrong, a record without a
    digest of its payload can't be confirmed: it comes with the problem beside its content.
    So does a record right before the place where a member was cut off, as part of the gap.
    """

    def next_start(after: int) -> int:
        found = [data.find(mark, after) for mark in (GZIP_MAGIC, VERSION_LINE)]
        return min([at for at in found if at >= 0], default=len(data))

    at, gap, problem, held = 0, None, None, ({}, b"")
    # The last damaged member's content, and how far it was read.
    salvaged, read_to = b"", 0
    while at < len(data):
        damage = None
        try:
            if data.startswith(GZIP_MAGIC, at):
                end, content, damage = unzip_member(data, at)
                rows = list(records_in(content))
                if not any(headers for _, headers, _ in rows) and (rows or damage):
                    raise ValueError(damage or rows[0][0])
            else:
                end, headers, payload = parse_record(data, at)
                # Gzip stores some content as it is, where the search would find it again.
                if at < read_to and data[at:end] in salvaged:
                    raise ValueError("record of a damaged gzip member")
                rows = [(None, headers, payload)]
        except ValueError as error:
            if gap is None:
                gap, problem, held = at, str(error), ({}, b"")
            at = next_start(at + 1)
            continue
        if gap is not None and rows:
            yield gap, at - gap, problem, *held
            gap = None
        # What the damage leaves as a gap: the rest after the last record, or that record.
        rest = rows.pop()[1:] if damage == CUT_OFF or (damage and not rows[-1][1]) else ({}, b"")
        for found, headers, payload in rows:
            if damage == DAMAGED and headers and payload_digest(headers) is None:
                found = damage
            yield at, end - at, found, headers, payload
        if damage:
            gap, problem, held = at, damage, rest
            salvaged, read_to = content, end
            at = next_start(at + 1)
        else:
            at = end
    if gap is not None:
        yield gap, len(data) - gap, problem, *held


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and gap of the archives in ``folder``, gzipped or not.

    Columns: file, offset, length, problem (null for a record), headers (names in
    lower case) and payload. An empty file has no rows.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["file", "offset", "length", "problem", "headers", "payload"]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for row in scan_archive(content):
                    rows.append((path, *row))
                    held += len(row[-1])
                    if held > 8_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(scan, RECORD_SCHEMA)


def page_records(archive: DataFrame) -> DataFrame:
    """Pages as ``read_archives`` found them: id, payload size and digest, type, original page."""

    def page(header: str) -> Column:
        return F.regexp_extract(F.col("headers")[header], r"<urn:page:(-?\d+)>", 1).try_cast("long")

    is_revisit = F.col("headers")["warc-type"] == "revisit"
    records = archive.where("problem is null").select(
        page("warc-record-id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("stored_bytes"),
        F.when(is_revisit, F.split_part(F.col("headers")["warc-payload-digest"], F.lit(":"), F.lit(2)))
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
    # A revisit's size is that of the response with the same payload.
    stored = records.where("record_type = 'response'").groupBy("payload_digest").agg(
        F.max("stored_bytes").alias("payload_bytes")
    )
    return records.join(stored, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archive_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all pages to archives and list what a reader finds in them."""
    folder = folder or new_run_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), folder)
    return page_records(read_archives(spark, folder))
