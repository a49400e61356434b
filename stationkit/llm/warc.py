"""Web archives: write pages as WARC records, read archives back, assemble captures.

A capture is spread over several records: the response (or a revisit, which names an
earlier response with the same payload instead of repeating it), the request and the
metadata.  The latter two point to the first through ``WARC-Concurrent-To``.  Reading
joins them on that id and returns one nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.session import run_dir
from stationkit.sources.readings import read_table

CRLF = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes that the reader gathers before it hands rows on.
BATCH_BYTES = 16 << 20

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, warc_date string, "
    "payload_digest string, payload_bytes bigint, payload binary, fields map<string,string>"
)


def _record(kind: str, record_id: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One WARC record as text; a header whose value is NULL is left out."""
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id), ("WARC-Date", now), *fields]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in head]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block))
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, length), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100, pages_per_file: int = 10_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files to a new folder.

    Every page gives a request, a metadata record with its page id, and a response with the
    html in UTF-8 (NULL: empty).  Of pages with equal payloads of at least
    ``min_revisit_bytes``, only the one with the smallest id is a response; the others are
    revisits of it.  Repeated rows stay repeated.  Spark's text writer makes the files, so
    they can go to any store and a lost task leaves nothing behind.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    safe_url = F.regexp_replace(F.trim("url"), r"[\x00-\x20\x7f]", "%20")
    rows = pages.select("page_id", safe_url.alias("url"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    large = F.octet_length("html") >= min_revisit_bytes
    firsts = (
        rows.filter(large)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    rows = rows.join(firsts, "digest", "left")

    def urn(kind: str, page_id: str) -> Column:
        h = F.md5(F.concat_ws("|", F.lit(kind), F.coalesce(F.col(page_id).cast("string"), F.lit("")), "digest"))
        parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))

    capture = urn("capture", "page_id")
    revisits = large & (F.col("page_id") != F.col("first_id")) | large & F.col("page_id").isNull() & F.col("first_id").isNotNull()
    revisits = F.coalesce(revisits, F.lit(False))
    uri = ("WARC-Target-URI", F.col("url"))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    http = ("Content-Type", F.lit("application/http;msgtype=response"))
    answer = F.lit(CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""]))
    response = _record("response", capture, [uri, digest, http], F.concat(answer, "html"))
    revisit = _record("revisit", capture, [uri, digest, ("WARC-Profile", F.lit(IDENTICAL)), ("WARC-Refers-To", urn("capture", "first_id")), http], answer)
    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit(""))
    target = F.coalesce(F.regexp_extract("url", r"^\w+://[^/?#]*([^#]*)", 1), F.lit(""))
    asked = F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF * 2))
    to = ("WARC-Concurrent-To", capture)
    request = _record("request", urn("request", "page_id"), [to, uri, ("Content-Type", F.lit("application/http;msgtype=request"))], asked)
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF))
    metadata = _record("metadata", urn("metadata", "page_id"), [to, uri, ("Content-Type", F.lit("application/warc-fields"))], about)
    records = rows.select(F.explode(F.array(request, F.when(revisits, revisit).otherwise(response), metadata)).alias("value"))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", 3 * pages_per_file).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of every record of an unpacked WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record can't start with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends within a record")
        yield headers, block


def _row(headers: dict[str, str], block: bytes) -> dict:
    kind, fields, payload = headers.get("warc-type"), None, None
    if kind in ("response", "request", "revisit"):
        payload = block.partition(b"\r\n\r\n")[2]
    elif headers.get("content-type") == "application/warc-fields":
        pairs = (line.partition(":") for line in block.decode("utf-8", "replace").splitlines() if ":" in line)
        fields = [(k.strip(), v.strip()) for k, _, v in pairs]
    digest = hashlib.sha256(payload).hexdigest() if kind == "response" else headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": kind,
        "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "warc_date": headers.get("warc-date"),
        "payload_digest": digest,
        "payload_bytes": len(payload) if kind == "response" else None,
        "payload": payload if kind == "response" else None,
        "fields": fields,
    }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, gzipped or not (see ``RECORD_SCHEMA``).

    Digest and size of a response are those of the payload that was read."""
    text = pa.string()
    types = [text] * 7 + [pa.int64(), pa.binary(), pa.map_(text, text)]
    schema = pa.schema([(c.split()[0], t) for c, t in zip(RECORD_SCHEMA.split(", "), types)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_buffer()
                stream = io.BufferedReader(pa.BufferReader(raw))
                if stream.peek(2)[:2] == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                rows, held = [], 0
                for headers, block in parse_records(stream):
                    rows.append(_row(headers, block))
                    held += len(block) + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with its request and metadata.

    Requests and metadata are joined through the record they are concurrent to; a capture
    without them has NULL there.  Where several records of one kind, or repeated ones, name the
    same capture, one of them is taken, so captures are never multiplied.
    """

    def beside(kind: str, *columns: str) -> DataFrame:
        own = records.filter(F.col("record_type") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
        return own.agg(F.any_value(F.struct(F.col("record_id").alias("id"), *columns)).alias(kind))

    main = records.filter(F.col("record_type").isin("response", "revisit")).drop("concurrent_to", "fields")
    return main.join(beside("request", "target_uri", "warc_date"), "record_id", "left").join(beside("metadata", "fields"), "record_id", "left")


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all pages, read the archives back and report what each page became.

    A revisit's size is that of the response it names."""
    path = out_dir or run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path)).select(
        F.try_element_at("metadata.fields", F.lit("page-id")).try_cast("bigint").alias("page_id"),
        "record_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").alias("refers_to_record"),
    )
    responses = captures.filter("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.any_value("page_id").alias("refers_to"), F.any_value("payload_bytes").alias("first_bytes")
    )
    # Only revisits are joined: responses name no record, and all those NULLs would meet in one task.
    again = captures.filter("record_type = 'revisit'").join(responses, "refers_to_record", "left")
    first = captures.filter("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("bigint").alias("refers_to"))
    return first.unionByName(again.select("page_id", F.col("first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))
