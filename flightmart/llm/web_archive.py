"""Web archives: WARC files with deduplicated payloads, and an index of captures ordered by URL and time."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of at least this many bytes are stored once.
LEAST_REVISITED = 1000

#: An archive file is read whole by one task, so it holds no more records than this.
RECORDS_PER_FILE = 500

INDEX = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, payload_digest string,"
    " payload_bytes long, file string, offset long"
)
_NAMES = [column.split()[0] for column in INDEX.split(",")]


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one WARC record per row of ``page_id, url, html, captured_at`` to files in the new folder ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISITED`` bytes, the one with the largest id is stored as a
    response and the others as revisits that refer to it.  Files are compressed.  A null html is an empty payload.  Page ids are unique.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), "captured_at", payload.alias("payload"), F.octet_length(payload).alias("bytes"))
    # only large payloads look for their equals; the others, many of them empty, stay where they are
    large = pages.where(F.col("bytes") >= LEAST_REVISITED).withColumn("content", F.sha2("payload", 256))
    stored_once = large.groupBy("content").agg(F.max("page_id").alias("original"))
    small = pages.where(F.col("bytes") < LEAST_REVISITED).withColumn("original", F.col("page_id"))
    pages = large.join(stored_once, "content").drop("content").unionByName(small)
    revisits = F.col("original") != F.col("page_id")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        F.when(revisits, line("WARC-Refers-To", record_id(F.col("original")))).otherwise(""),
        line("Content-Length", F.when(revisits, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"),
        F.when(revisits, "").otherwise(F.col("payload")),
    )
    # a record ends with two line breaks, which the writer puts after every row
    pages.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that the pages of a domain sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and payload of every record of an archive's content."""
    offset = 0
    while offset < len(content):
        end = content.index(b"\r\n\r\n", offset)
        headers = dict(line.split(": ", 1) for line in content[offset:end].decode().split("\r\n")[1:])
        payload = content[end + 4 : end + 4 + int(headers["Content-Length"])]
        yield offset, headers, payload
        offset = end + 4 + len(payload) + 4


def merged(runs: list[list[tuple]]) -> Iterable[tuple]:
    """The rows of sorted runs in order, by a tree of losers: one comparison per level for each row."""
    runs, k = [iter(run) for run in runs], len(runs)
    heads = [next(run, None) for run in runs]
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and (heads[a], a) < (heads[b], b))
    # nodes 1 to k - 1 hold the loser of their match; the leaves k to 2k - 1 stand for the runs
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(runs[winner], None), (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``, ordered by URL key and capture time over the partitions of the result.

    Each file gives a run of captures.  Ranges of keys are dealt to tasks, and each task merges the runs' shares of
    its range.  Digests and sizes are those of the full payload, computed anew from what was stored; a revisit has
    the digest in its header, and no size.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda value: int(value.rpartition(":")[2].rstrip(">")) if value else None
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for offset, h, payload in records(gzip.decompress(content.as_py())):
                    revisit = h["WARC-Type"] == "revisit"
                    digest = h["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"the payload at {offset} of {file} does not match its digest")
                    rows.append((url_key(h["WARC-Target-URI"]), h["WARC-Date"], number(h["WARC-Record-ID"]), h["WARC-Type"], number(h.get("WARC-Refers-To")), digest, None if revisit else len(payload), file, offset))
                yield _batch(rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(row[7], []).append((row[:3], row))
        rows = [row for _, row in merged(list(runs.values()))]
        for start in range(0, len(rows), 10_000):
            yield _batch(rows[start : start + 10_000])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    ranged = files.mapInArrow(read, INDEX).repartitionByRange("url_key", "captured_at", "page_id")
    return ranged.sortWithinPartitions("file", "url_key", "captured_at", "page_id").mapInArrow(merge, INDEX)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64()}
    columns = [pa.array([row[i] for row in rows], types[c.split()[1]]) for i, c in enumerate(INDEX.split(","))]
    return pa.RecordBatch.from_arrays(columns, _NAMES)


def with_payload_sizes(index: DataFrame) -> DataFrame:
    """The index with the size of the full payload for revisits too, from the response they refer to."""
    originals = index.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"))
    return index.join(originals, "refers_to", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).select(*index.columns)
