"""WARC archives: write pages as records, read records back into pages.

A response is an HTTP message in chunked transfer coding.  One longer than
``segment_bytes`` continues in further records, possibly in other files.
Reading groups those by the identifier of the first one, orders them by segment
number, checks the total length and decodes the chunks.  Archives are
gzip files written and read by Spark, so any file system that Spark knows will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.session import ship_package

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD = "record_id string, type string, refers_to string, digest string, segment int, total long, block binary"
PAGE = "record_id string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 16384) -> bytes:
    """Chunked transfer coding; an empty payload is the last chunk alone."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Payload of a chunked body; chunk extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        if body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    # the writer's line separator is the second of the two line ends after a block
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n"


def _records(name: str, url: str | None, first: str, payload: bytes | None, digest: str, segment_bytes: int) -> Iterator[bytes]:
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "") or None
    base = {"WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    if payload is None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit", **base, "WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": profile}, b"")
        return
    block = HTTP_HEAD + chunked(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    many = len(parts) > 1
    yield _record({"WARC-Type": "response", **base, "Content-Type": "application/http; msgtype=response", "WARC-Segment-Number": 1 if many else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{name}:{number}>", "WARC-Date": base["WARC-Date"], "WARC-Target-URI": uri,
            "WARC-Segment-Origin-ID": base["WARC-Record-ID"], "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }, part)


def write_pages(pages: DataFrame, path: str, min_bytes: int = 0, segment_bytes: int = 65536, records_per_file: int = 4096) -> None:
    """Write columns ``page_id``, ``url`` and ``html`` (null: empty) as archives.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is stored and the others refer to it.  Every row has a
    record of its own, also where rows repeat an id; of equal rows each is
    stored.  A file holds at most ``records_per_file``
    records of at most ``segment_bytes`` bytes each."""
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit("")).cast("binary")
    each = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"), F.sha1(html).alias("sha1"))
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")
    firsts = each.groupBy("sha1").agg(F.min(order).alias("first"))
    alone = (F.octet_length("payload") < min_bytes) | F.col("page_id").eqNullSafe(F.col("first.page_id"))
    name = lambda page, row: F.concat_ws(":", F.coalesce(page.cast("string"), F.lit("null")), row)
    rows = each.join(firsts, "sha1").select(
        name(F.col("page_id"), F.col("row")).alias("name"), "url", name(F.col("first.page_id"), F.col("first.row")).alias("first"), "sha1",
        F.when(alone, F.col("payload")).alias("payload"),
    )

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                out += _records(row.name, row.url, row.first, row.payload, base64.b32encode(bytes.fromhex(row.sha1)).decode(), segment_bytes)
            yield pd.DataFrame({"record": out})

    records = rows.mapInPandas(build, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(data: bytes) -> Iterator[tuple]:
    """Records of one uncompressed archive, as RECORD names their fields."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(fields["content-length"])
        block = data[end + 4 : end + 4 + size]
        if len(block) < size:
            raise ValueError("an archive ends inside a record")
        number = fields.get("warc-segment-number")
        total = fields.get("warc-segment-total-length")
        yield (
            fields.get("warc-segment-origin-id") or fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, int(number or 1), int(total) if total else None, block,
        )
        at = end + 4 + size


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; continuations carry the id of their first record."""
    ship_package(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                yield pd.DataFrame(parse_records(data), columns=[c.split()[0] for c in RECORD.split(", ")]).astype({"total": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per page (PAGE) from its segments.

    Records that repeat an id and a segment number count once.  A missing
    segment, a wrong total length or a wrong digest is an error.  Revisits have
    no payload of their own."""
    whole = records.groupBy("record_id").agg(
        F.min(F.when(F.col("type") != "continuation", F.col("type"))).alias("record_type"), F.min("refers_to").alias("refers_to"),
        F.min("digest").alias("digest"), F.max("total").alias("total"), F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"),
    ).select("record_id", "record_type", "refers_to", "digest", "total", F.transform("parts", lambda p: p.segment).alias("segments"), F.transform("parts", lambda p: p.block).alias("blocks"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                message = b"".join(row.blocks)
                if list(row.segments) != list(range(1, len(row.segments) + 1)) or not pd.isna(row.total) and row.total != len(message):
                    raise ValueError(f"{row.record_id}: segments are missing")
                if row.record_type != "response":
                    out.append((row.record_id, row.record_type, row.refers_to, None, None, row.digest))
                    continue
                head, _, body = message.partition(b"\r\n\r\n")
                payload = dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body
                digest = payload_digest(payload)
                if row.digest and row.digest != digest:
                    raise ValueError(f"{row.record_id}: the payload does not have its digest")
                out.append((row.record_id, row.record_type, None, payload, len(payload), digest))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PAGE.split(", ")]).astype({"payload_bytes": "Int64"})

    return whole.mapInPandas(join, PAGE)


def archive_round_trip(pages: DataFrame, path: str, **options) -> DataFrame:
    """Write pages to ``path``, read them back, and describe each record."""
    write_pages(pages, path, **options)
    found = assemble(read_records(pages.sparkSession, path)).drop("payload")
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+):", 1).try_cast("long")
    stored = found.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("stored_bytes"))
    return found.join(stored, "payload_digest", "left").select(
        page("record_id").alias("page_id"), F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", page("refers_to").alias("refers_to"),
    )
