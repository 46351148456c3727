"""Web pages as WARC archives, and a global index of their captures.

Each task sorts its pages by URL key and time and writes them to archives
of bounded size, so every archive is a sorted run of captures. Each record
is a gzip member of its own and can be read without the others. Pages whose
payload was stored before become revisit records that name it. The index
is read from the archives: its entries are dealt out by ranges of URL key
and time, and each range merges its runs with a tree of losers into
capture histories in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.tables import new_workspace, read, stored

#: Payloads under this size are stored each time.
LEAST_SHARED_BYTES = 100
_ARCHIVE_BYTES = 16 << 20
_GAP = b"\r\n\r\n"  # ends a record's headers, and the record
_EMPTY = gzip.compress(b"", mtime=0)  # Spark ends every file with a separator; as an empty member it adds nothing
_INFLATE_AT_ONCE = 1 << 16
_ID = "urn:x-capture:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY = (
    "page_id long, url string, captured_at string, archive string, offset long, length long, "
    "payload_bytes long, payload_digest string, record_type string, refers_to long"
)
_INDEX = f"url_key string, {_ENTRY}"


def url_key(url: Column) -> Column:
    """Host with its parts reversed, then path and query, in lower case: pages of a site sort together."""
    bare = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://(www\\.)?", ""))
    host = F.regexp_extract(bare, "^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), F.substr(bare, F.length(host) + 1))


def record(page_id: int | None, url: str | None, captured_at: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit holds the HTTP headers only."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _GAP
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {captured_at}",
        *([] if url is None else [f"WARC-Target-URI: {url}"]),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_ID}{refers_to}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(lines).encode() + _GAP + block + _GAP, 6, mtime=0)


def members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member that is not empty."""
    at, view = 0, memoryview(data)
    while at < len(data):
        inflate, content, end = zlib.decompressobj(31), [], at
        while not inflate.eof:
            some = view[end : end + _INFLATE_AT_ONCE]
            if not some:
                raise EOFError(f"the archive ends within the record at {at}")
            content.append(inflate.decompress(some))
            end += len(some) - len(inflate.unused_data)
        if any(content):
            yield at, end - at, b"".join(content)
        at = end


def _number(uri: str) -> int | None:
    digits = uri.strip("<>").removeprefix(_ID)
    return int(digits) if digits else None


def captures(name: str, data: bytes) -> Iterator[dict]:
    """The entries of an archive's records, with size and digest taken from the payloads it holds."""
    for at, length, content in members(data):
        begin = content.index(_GAP) + len(_GAP)
        headers = dict(line.split(": ", 1) for line in content[: begin - len(_GAP)].decode().split("\r\n")[1:])
        end = begin + int(headers["Content-Length"])
        payload_at = content.index(_GAP, begin) + len(_GAP)
        size, digest = end - payload_at, hashlib.sha256(memoryview(content)[payload_at:end]).hexdigest()
        if headers["WARC-Type"] == "revisit":
            size = int(content[begin:payload_at].split(b"Content-Length: ")[1].split(b"\r\n")[0])
            digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        yield {
            "page_id": _number(headers["WARC-Record-ID"]),
            "url": headers.get("WARC-Target-URI"),
            "captured_at": headers["WARC-Date"],
            "archive": name,
            "offset": at,
            "length": length,
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": headers["WARC-Type"],
            "refers_to": _number(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None,
        }


def merged(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs. Each inner node of the tree keeps the loser of its match, so the next winner is found on one path."""
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    losers: list[int | None] = [None] * len(runs)

    def play(run: int) -> int | None:
        """Let a run play its way up; returns the winner of all, or nothing while others are still to come."""
        node = (run + len(runs)) // 2
        while node:
            other = losers[node]
            if other is None:
                losers[node] = run
                return None
            if heads[other] is not None and (heads[run] is None or heads[other] < heads[run]):
                losers[node], run = run, other
            node //= 2
        return run

    winner = None
    for run in range(len(runs)):
        winner = play(run)
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        winner = play(winner)


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write a record per page; null html is an empty payload.

    Of pages with an equal payload of at least 100 bytes the one with the
    smallest page_id holds it and the others refer to it. ``captured_at``
    is the time of writing unless given. White space and control characters
    in URLs become ``%20``.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    when = F.date_format(F.current_timestamp() if captured_at is None else captured_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    url = F.regexp_replace("url", "[\\x00-\\x20\\x7F]+", "%20")
    rows = pages.select("page_id", url.alias("url"), F.coalesce(when, F.lit("")).alias("captured_at"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    long = F.octet_length("html") >= LEAST_SHARED_BYTES
    firsts = rows.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    marked = rows.join(firsts.select("digest", "first"), "digest", "left").withColumn("refers_to", refers_to).drop("first")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, held = [], 0
        for batch in batches:
            for row in batch.select(["page_id", "url", "captured_at", "html", "digest", "refers_to"]).to_pylist():
                records.append(record(row["page_id"], row["url"], row["captured_at"], row["html"].encode(), row["digest"], row["refers_to"]))
                held += len(records[-1])
                if held >= _ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"archive": [b"".join(records)]})
                    records, held = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"archive": [b"".join(records)]})

    runs = marked.withColumn("url_key", url_key(F.col("url"))).sortWithinPartitions("url_key", "captured_at", "page_id")
    written = runs.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
    written.write.options(encoding="ISO-8859-1", lineSep=_EMPTY.decode("latin-1"), maxRecordsPerFile=1).text(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all archives in global order of URL key, time and page."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (x.split() for x in _ENTRY.split(", "))])
        for batch in batches:
            for name, data in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                yield pa.RecordBatch.from_pylist(list(captures(name, data.as_py())), schema)

    def histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                order = (row["url_key"] or "", row["captured_at"], -1 if row["page_id"] is None else row["page_id"], row["archive"], row["offset"])
                runs.setdefault(row["archive"], []).append((order, row))
        if runs:
            for rows in batched(merged(list(runs.values())), 10_000):
                yield pa.RecordBatch.from_pylist([row for _, row in rows], schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = stored(files.mapInArrow(entries, _ENTRY).select(url_key(F.col("url")).alias("url_key"), "*"), "capture-runs")
    dealt = found.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("archive", "offset")
    return dealt.mapInArrow(histories, _INDEX)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and list the captures found in the archives."""
    path = new_workspace(spark, "web-archives")
    write_archives(read(spark, base_dir, "pages"), path)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset", "length"]
    return read_index(spark, path).select(columns)
