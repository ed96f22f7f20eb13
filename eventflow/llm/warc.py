"""Web archives and their capture history.

Pages are written as WARC records: the first page with a payload as a
response, later ones with an equal payload as revisits that refer to it.
Archives are Spark text files whose line separator is the blank line that ends
a WARC record, so they can be on any storage that Spark writes to.

An index over many archives is built as an external merge. Each archive's
captures are sorted by URL key and time on their own and kept as a run on
shared storage. The order of all captures is cut into ranges, and each task
merges its range of all runs with a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.staging import text_or_empty, written

END = "\r\n\r\n"
ARCHIVE_BYTES = 32 * 2**20
CAPTURES_PER_RANGE = 20_000
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, place long"
)


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 of the SHA-1: each 5 hexadecimal digits are 4 of base32."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, captured_at: str) -> DataFrame:
    """pages(page_id, url, html) as WARC records, without the blank line after each."""
    rows = pages.select("page_id", F.regexp_replace(text_or_empty("url"), r"[\r\n]", "").alias("url"), text_or_empty("html").alias("html")).withColumn("same", F.sha2("html", 256))
    first = rows.groupBy("same").agg(F.min("page_id").alias("first_id"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    reply = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(END))
    block = F.concat(reply, F.when(revisit, "").otherwise(F.col("html")))

    def named(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    def identity(page: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    return (
        rows.join(first, "same")
        .withColumn("block", block)
        .select(
            F.concat_ws(
                "\r\n",
                F.lit("WARC/1.1"),
                named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
                named("WARC-Record-ID", identity("page_id")),
                named("WARC-Target-URI", F.col("url")),
                named("WARC-Date", F.lit(captured_at)),
                named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
                F.when(revisit, named("WARC-Refers-To", identity("first_id"))),
                F.when(revisit, named("WARC-Profile", F.lit(PROFILE))),
                F.lit("Content-Type: application/http; msgtype=response"),
                F.concat(F.lit("Content-Length: "), F.octet_length("block"), F.lit(END), F.col("block")),
            ).alias("record")
        )
    )


def write_archives(pages: DataFrame, path: str, captured_at: str) -> None:
    """Write pages as gzipped WARC files of about ARCHIVE_BYTES before compression."""
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    per_file = max(1, int(ARCHIVE_BYTES / (mean + 500)))
    records(pages, captured_at).write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path)


def url_key(url: str) -> str:
    """Sort key of a URL: host names from the right, then path and query."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        return url


def page_of(identity: str | None) -> int | None:
    number = (identity or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def captures(data: bytes) -> Iterator[tuple]:
    """Read the records of an archive; a damaged payload is an error."""
    at = 0
    while at < len(data):
        start = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at : start - 4].decode().split("\r\n")[1:])
        end = start + int(head["Content-Length"])
        payload = data.index(b"\r\n\r\n", start) + 4
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(data[start : payload - 4].rpartition(b": ")[2])
        if head["WARC-Type"] == "response" and (end - payload != size or base64.b32encode(hashlib.sha1(data[payload:end]).digest()).decode() != digest):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        url = head["WARC-Target-URI"]
        yield url_key(url), head["WARC-Date"], page_of(head["WARC-Record-ID"]), url, size, digest, head["WARC-Type"], page_of(head.get("WARC-Refers-To"))
        at = end + 4


def order(capture: tuple) -> tuple:
    """By URL key, time and page; captures without a page first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def table_of(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns, dtype=object)


def sorted_run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each archive's captures in order, with their places in it."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            run = sorted(captures(gzip.decompress(content)), key=order)
            name = path.rpartition("/")[2]
            yield table_of([(*capture, name, place) for place, capture in enumerate(run)], [c.split()[0] for c in CAPTURE.split(", ")])


def loser_tree(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs. Each inner node keeps the loser of its two sides, so
    the next head of the winning run plays only its way up to the root."""
    k = len(runs)
    rest = [iter(run) for run in runs]
    heads = [next(r, None) for r in rest]
    losers: list[int | None] = [None] * k

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and (order(heads[a]), a) < (order(heads[b]), b))

    def play(run: int) -> int | None:
        node = (run + k) // 2
        while node:
            other = losers[node]
            if other is None:  # the first to arrive waits for its opponent
                losers[node] = run
                return None
            if beats(other, run):
                losers[node], run = run, other
            node //= 2
        return run

    winner = None
    for run in range(k):
        winner = play(run)
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(rest[winner], None)
        winner = play(winner)


def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge one range: rows of each run are together and in order."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in batch.itertuples(index=False):
            row = tuple(None if x is None or x != x else x for x in row)
            number = lambda x: None if x is None else int(x)
            runs.setdefault(row[8], []).append((row[0], row[1], number(row[2]), *row[3:7], number(row[7]), row[8]))
    part = TaskContext.get().partitionId()
    rows = [(*capture, part, place) for place, capture in enumerate(loser_tree(list(runs.values())))]
    if rows:
        yield table_of(rows, [*(c.split()[0] for c in CAPTURE.split(", ")[:-1]), "merge_range", "merge_place"])


def capture_history(spark: SparkSession, archives: str) -> DataFrame:
    """All captures of the archives in a folder; merge_range and merge_place
    give their order by URL key, time and page."""
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    runs = written(files.mapInPandas(sorted_run, CAPTURE), "capture-runs")
    ranges = max(1, -(-runs.count() // CAPTURES_PER_RANGE))
    # As text, page numbers beside nulls stay exact in pandas.
    dealt = runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").sortWithinPartitions("archive", "place")
    dealt = dealt.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return dealt.mapInPandas(merged, CAPTURE.replace("place long", "merge_range int, merge_place long"))


def archived(pages: DataFrame, path: str, captured_at: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write pages to new archives under path and read their history back:
    one row per row of pages, with page_id, url, payload_bytes,
    payload_digest, record_type, refers_to and its place in the history.

    Pages carry no time, so all have the time of their crawl, captured_at. A
    null html is an empty payload, a null url an empty one. Of equal payloads
    the smallest page_id is the response, also where that row is repeated. A
    row without page_id revisits the page with its payload, if there is one.
    An empty table gives an empty result. Other columns are ignored.
    """
    write_archives(pages, path, captured_at)
    return capture_history(pages.sparkSession, path)
