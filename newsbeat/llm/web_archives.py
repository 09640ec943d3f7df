"""Keep web pages in WARC archives, with an index that finds any record by one short read.

Each task writes an archive of its own, in which every record is compressed by itself, and an index row
for each record: archive, offset, length, URL and digest. To read pages back, the index rows wanted are
sorted by place, and records that lie close together are fetched by one read.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.tables import file_system, shared_folder

MIN_SHARED_BYTES = 100
MOST_GAP = 1 << 16
MOST_READ = 1 << 23
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:x-page:"
_END = b"\r\n\r\n"


def record_bytes(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, written: str) -> bytes:
    """One record, compressed. A record that refers to another keeps its own headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_RECORD}{quote(page_id or '')}>",
            f"WARC-Date: {written}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_RECORD}{quote(refers_to)}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + _END + block + _END) + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's headers, the stored HTTP headers and the payload, of one compressed record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(_END)
    fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    headers = fields(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(_END)
    return headers, fields(http), payload


def shared_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Payloads of at least `min_bytes` that several pages have: shared (digest), original (smallest page_id)."""
    large = pages.filter(F.octet_length("html") >= min_bytes)
    groups = large.groupBy(F.sha2("html", 256).alias("shared")).agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    return groups.filter("n > 1 and original is not null").drop("n")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Write all pages (page_id, url, html) into archives in `folder`, and return their index.

    Returns archive, offset, length, page_id, url and digest (SHA-256 of the HTML, a null counting as
    empty). Of pages with equal HTML of at least `min_bytes` bytes, the one with the smallest page_id is
    stored; the others refer to it. Rows that share this page_id are all stored, and so are pages
    of a group without any page_id.

    The index is written last, to `folder`/index, and names the archives that count: those of tasks
    that failed or ran twice are left out. The folder must be one that all executors share.
    """
    spark = pages.sparkSession
    columns = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    # As a table, its size is known: Spark broadcasts it if it is small, and else splits hot digests.
    shared_payloads(columns, min_bytes).write.parquet(f"{folder}/shared")
    columns = columns.withColumn("digest", F.sha2("html", 256)).join(spark.read.parquet(f"{folder}/shared"), F.col("digest") == F.col("shared"), "left")
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("original")), None).otherwise(F.col("original"))
    columns = columns.select("page_id", "url", "digest", "html", F.col("page_id").cast("string").alias("name"), refers_to.cast("string").alias("refers_to"))
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        files, path = file_system(folder)
        archive, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{archive}", compression=None) as out:
            for batch in batches:
                lengths = []
                for url, digest, html, name, refers_to in zip(*(batch.column(c) for c in ("url", "digest", "html", "name", "refers_to"))):
                    record = record_bytes(name.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(), refers_to.as_py(), written)
                    out.write(record)
                    lengths.append(len(record))
                *starts, offset = accumulate(lengths, initial=offset)
                yield pa.record_batch([pa.array([archive] * len(lengths), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), batch.column("page_id"), batch.column("url"), batch.column("digest")],
                                      ["archive", "offset", "length", "page_id", "url", "digest"])

    kind = pages.schema["page_id"].dataType.simpleString()
    columns.mapInArrow(write, f"archive string, offset long, length long, page_id {kind}, url string, digest string").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def joined_ranges(ranges: list[tuple[int, int]], most_gap: int = MOST_GAP, most_read: int = MOST_READ) -> Iterator[tuple[int, int, int]]:
    """Join sorted (offset, length) ranges whose gaps are short: start, end and number of ranges of each read."""
    start, end, n = 0, 0, 0
    for offset, length in ranges:
        if n and (offset - end > most_gap or max(end, offset + length) - start > most_read):
            yield start, end, n
            n = 0
        if not n:
            start = end = offset
        end, n = max(end, offset + length), n + 1
    if n:
        yield start, end, n


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records of some rows of an index from the archives in `folder`.

    Returns page_id, url, record_type (response or revisit), refers_to (page_id of the page that holds
    the HTML, for revisits), payload_bytes and payload_digest (of the whole HTML), and html, which is
    null for revisits. The index rows are sorted by place over all tasks; a task holds one read of
    about MOST_READ bytes, or one larger record, at a time.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    places = index.select("archive", "offset", "length", "page_id", "url").repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")

    def read(batches):
        files, path = file_system(folder)
        name, source = None, None
        for batch in batches:
            archives = batch.column("archive").to_pylist()
            ranges = list(zip(batch.column("offset").to_pylist(), batch.column("length").to_pylist()))
            cuts = [0, *(i for i in range(1, len(archives)) if archives[i] != archives[i - 1]), len(archives)]
            for first, last in zip(cuts, cuts[1:]):
                if archives[first] != name:
                    name, source = archives[first], files.open_input_file(f"{path}/{archives[first]}")
                at = first
                for start, end, n in joined_ranges(ranges[first:last]):
                    source.seek(start)
                    data = source.read(end - start)
                    found = [parse_record(data[offset - start : offset - start + length]) for offset, length in ranges[at : at + n]]
                    yield table(batch.slice(at, n), found)
                    at += n

    def table(rows: pa.RecordBatch, found: list) -> pa.RecordBatch:
        heads = [head for head, _, _ in found]
        stored = [head["WARC-Type"] == "response" for head in heads]
        return pa.record_batch({
            "page_id": rows.column("page_id"), "url": rows.column("url"), "record_type": pa.array([head["WARC-Type"] for head in heads], pa.string()),
            "refers_to": pa.array([head["WARC-Refers-To"][len(_RECORD) + 1 : -1] if "WARC-Refers-To" in head else None for head in heads], pa.string()),
            "payload_bytes": pa.array([len(payload) if own else int(http["Content-Length"]) for own, (_, http, payload) in zip(stored, found)], pa.int64()),
            "recorded": pa.array([head["WARC-Payload-Digest"].removeprefix("sha256:") for head in heads], pa.string()),
            "html": pa.array([payload.decode() if own else None for own, (_, _, payload) in zip(stored, found)], pa.string())})

    rows = places.mapInArrow(read, f"page_id {kind}, url string, record_type string, refers_to string, payload_bytes long, recorded string, html string")
    digest = F.when(F.col("record_type") == "response", F.sha2("html", 256)).otherwise(F.col("recorded"))
    return rows.select("page_id", "url", "record_type", F.url_decode("refers_to").cast(kind).alias("refers_to"), "payload_bytes", digest.alias("payload_digest"), "html")


def archive_report(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the whole pages table, read every record back and report what it holds."""
    folder = shared_folder(spark, "archives")
    index = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
