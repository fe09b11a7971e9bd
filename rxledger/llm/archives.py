"""Web archives (WARC 1.0) of captured pages, and one index over all of them.

Pages are written as archives by Spark's text writer, whose line separator is
the blank lines that end every record. Reading back gives each archive's
captures as a locally sorted run. Spark partitions the captures by key range,
and a loser tree merges the pieces of the runs in each range, so that the index
is ordered by URL key and capture time over all archives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import stored

REVISIT_BYTES = 100
ARCHIVE_RECORDS = 1000
RANGE_ENTRIES = 50_000
BATCH_ENTRIES = 10_000
BROADCAST_DIGESTS = 500_000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ENTRY = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, record_offset long, record_bytes long"
)
_FIELDS = [field.split()[0] for field in _ENTRY.split(", ")]
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64()}
_ARROW_FIELDS = [(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, _ENTRY.split(", "))]


def write_archives(pages: DataFrame, path: str, records: int = ARCHIVE_RECORDS) -> None:
    """Write one record per row of ``pages`` (page_id, url, html, captured_at) below ``path``.

    The payload is the html in UTF-8, empty for null. Among equal payloads of
    at least 100 bytes the one with the smallest page_id is a response, and the
    others are revisits that refer to it and carry no payload. The digests that
    occur repeatedly are sent to the payloads if there are at most half a
    million, about 50 MB. Otherwise payloads move once to meet them; skewed
    digests are split by adaptive execution.
    """
    seconds = F.unix_seconds(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))))
    clock = F.pmod(seconds, F.lit(86400))
    at = F.format_string(  # in UTC, whatever the session's time zone
        "%sT%02d:%02d:%02dZ", F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string"),
        F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60)
    pages = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20]", "").alias("url"),
        at.alias("at"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    repeated = (
        pages.where((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    repeated = stored(repeated, "repeated-payloads")
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    end = "\r\n"
    content = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "html"))
    record = F.concat(
        F.lit("WARC/1.0" + end + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(end + "WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"),
        F.lit(end + "WARC-Date: "), "at",
        F.lit(end + "WARC-Target-URI: "), "url",
        F.lit(end + "WARC-Payload-Digest: sha256:"), "digest",
        F.when(revisit, F.concat(
            F.lit(end + "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
            F.lit(end + "WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"),
            F.lit(end + "WARC-Payload-Length: "), F.octet_length("html").cast("string"),
        )).otherwise(""),
        F.lit(end + "Content-Type: application/http; msgtype=response" + end + "Content-Length: "),
        F.octet_length(content).cast("string"), F.lit(end + end), content,
    )
    pages.join(repeated, "digest", "left").select(record.alias("value")).write.option("lineSep", end * 2).option(
        "maxRecordsPerFile", records
    ).text(path)


def url_key(url: str) -> str:
    """Host names from the top level down, then path and query, in lower case."""
    try:
        parts = urlsplit(url.lower())
        host, rest = parts.hostname or "", parts.path + ("?" + parts.query if parts.query else "")
    except ValueError:
        host, rest = "", url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (rest or "/")


def records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Every record of an archive: offset, length, header fields in lower case, and payload."""
    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        lines = content[at:head].decode().split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = head + 4 + int(fields["content-length"])
        body = content[head + 4 : end]
        yield at, end + 4 - at, fields, body[body.index(b"\r\n\r\n") + 4 :]
        at = end + 4


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Each archive's captures below ``path`` as one sorted run (run, entries)."""

    def index(batches):
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                entries = []
                for offset, length, fields, payload in records(content.as_buffer().to_pybytes()):
                    revisit = fields["warc-type"] == "revisit"
                    url = fields.get("warc-target-uri", "")
                    entries.append((
                        url_key(url), fields["warc-date"], _number(fields["warc-record-id"]), url,
                        int(fields["warc-payload-length"]) if revisit else len(payload),
                        fields["warc-payload-digest"].partition(":")[2] if revisit
                        else hashlib.sha256(payload).hexdigest(),
                        fields["warc-type"], _number(fields.get("warc-refers-to")), name.as_py(), offset, length,
                    ))
                entries.sort(key=_order)
                rows = [dict(zip(_FIELDS, entry)) for entry in entries]
                yield pa.RecordBatch.from_pylist([{"run": name.as_py(), "entries": rows}], schema=run_schema)

    run_schema = pa.schema([("run", pa.string()), ("entries", pa.list_(pa.struct(_ARROW_FIELDS)))])
    struct = _ENTRY.replace(" string", ": string").replace(" long", ": long")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(index, f"run string, entries array<struct<{struct}>>")


def merge_runs(runs: list[list[tuple]], key=_order) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the loser of its match, so a new head of the winning
    run plays only against the losers on its way up.
    """
    count = len(runs)
    heads = [0] * count
    keys = [key(run[0]) if run else None for run in runs]

    def beats(a: int, b: int) -> bool:
        return keys[a] is not None and (keys[b] is None or (keys[a], a) < (keys[b], b))

    losers = [-1] * count
    winner = 0
    for run in range(count):  # a player waits at the first free node; the last one to arrive wins
        node, player = (run + count) // 2, run
        while node and losers[node] >= 0:
            if beats(losers[node], player):
                losers[node], player = player, losers[node]
            node //= 2
        if node:
            losers[node] = player
        else:
            winner = player
    while count and keys[winner] is not None:
        run = runs[winner]
        yield run[heads[winner]]
        heads[winner] += 1
        keys[winner] = key(run[heads[winner]]) if heads[winner] < len(run) else None
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_history(runs: DataFrame, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """Merge sorted runs (run, entries) to one index ordered by URL key, time and page_id.

    Returns the entries with key_range and place, which number them in order.
    Each range holds about ``range_entries`` captures, which one task merges in
    memory. Captures of one URL are divided by time, page_id and run, so a URL
    captured very often fills several ranges.
    """
    total = runs.agg(F.sum(F.size("entries"))).first()[0] or 0
    captures = runs.select("run", F.posexplode("entries").alias("run_place", "entry")).select("run", "run_place", "entry.*")
    ranges = captures.repartitionByRange(
        max(1, -(-total // range_entries)), "url_key", "captured_at", F.col("page_id").asc_nulls_first(), "run"
    ).sortWithinPartitions("run", "run_place").withColumn("key_range", F.spark_partition_id())

    def merge(batches):
        pieces, number = {}, 0
        for batch in batches:
            entries = zip(*[batch.column(name).to_pylist() for name in _FIELDS])
            for run, entry in zip(batch.column("run").to_pylist(), entries):
                pieces.setdefault(run, []).append(entry)
            if len(batch):
                number = batch.column("key_range")[0].as_py()
        merged, place = merge_runs(list(pieces.values())), 0
        while rows := list(islice(merged, BATCH_ENTRIES)):
            columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), _ARROW_FIELDS)]
            places = pa.array(range(place, place + len(rows)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(rows), pa.int32()), places, *columns], names=["key_range", "place", *_FIELDS])
            place += len(rows)

    return ranges.mapInArrow(merge, f"key_range int, place int, {_ENTRY}")


def archive_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as archives to the new folder ``path`` and return the merged index read back.

    Rows with null page_id, url or html are archived too; a row without page_id
    is always a response. Equal rows give equal records. An empty table gives
    an empty index. Extra columns are ignored.
    """
    write_archives(pages, path)
    return capture_history(stored(read_runs(pages.sparkSession, path), "capture-runs"))
