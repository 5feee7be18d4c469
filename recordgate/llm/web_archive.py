"""Web pages as WARC archives with a globally ordered capture index.

Every task writes its pages, sorted by URL key and time, into one archive and
leaves an equally sorted run of index entries. Ranges of URL keys are then merged
from all runs with a loser tree, which gives capture histories in global order.
Pages whose payload was archived before become revisit records without it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO
from uuid import UUID

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.common import stored
from recordgate.session import run_folder
from recordgate.sources.tables import table

INDEX = "page_id bigint, url_key string, captured_at timestamp, archive string, offset bigint, length bigint"
RECORDS = "archive string, offset bigint, page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
ORDER = ["url_key", "captured_at", "page_id"]
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Bytes read from an archive at a time.
CHUNK = 1 << 16


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32: every five hexadecimal digits are four of base 32."""
    digits = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def url_key(url: Column) -> Column:
    """Sort key that keeps a site's captures together: host labels from the last, then the rest of the URL."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[^:/?#]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def _record_id(page_id: int | str | None) -> str:
    """A URN that holds the page id; a missing id has its own."""
    return f"<urn:uuid:{UUID(int=0 if pd.isna(page_id) else 1 << 64 | int(page_id) % 2**64)}>"


def _page_id(record_id: str) -> int | None:
    number = UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    value = number % 2**64
    return None if not number else value - 2**64 if value >= 2**63 else value


def warc_record(page_id: int | None, url: str | None, captured_at: datetime, payload: bytes, digest: str, refers_to: int | str | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit that leaves the payload out."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        head |= {
            "WARC-Refers-To": _record_id(refers_to),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def _archive_writer(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        files.create_dir(root, recursive=True)
        offset = 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                places = []
                for row in batch.itertuples(index=False):
                    member = gzip.compress(
                        warc_record(row.page_id, row.url, row.captured_at, row.html.encode("utf-8", "replace"), row.digest, row.refers_to), 4, mtime=0
                    )
                    out.write(member)
                    places.append((offset, len(member)))
                    offset += len(member)
                entries = batch[["page_id", "url_key", "captured_at"]].copy()
                entries["archive"] = f"{folder}/{name}"
                entries["offset"], entries["length"] = [p[0] for p in places], [p[1] for p in places]
                yield entries

    return write


def archive_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of each compressed record of an archive, one at a time."""
    offset, ahead = 0, stream.read(CHUNK)
    while ahead:
        member, parts, start = zlib.decompressobj(31), [], offset
        while not member.eof:
            if not ahead:
                raise EOFError("the archive ends within a record")
            parts.append(member.decompress(ahead))
            offset += len(ahead) - len(member.unused_data)
            ahead = member.unused_data or stream.read(CHUNK)
        yield start, b"".join(parts)


def parse_record(content: bytes) -> dict[str, Any]:
    """Page id, type, payload size and digest, and the page referred to, of one WARC record."""
    lines, _, rest = content.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[: int(head["Content-Length"])].partition(b"\r\n\r\n")
    revisit = head["WARC-Type"] == "revisit"
    return {
        "page_id": _page_id(head["WARC-Record-ID"]),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else b32encode(hashlib.sha1(payload).digest()).decode(),
        "record_type": head["WARC-Type"],
        "refers_to": _page_id(head["WARC-Refers-To"]) if revisit else None,
    }


def _read_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def table_of(found: list[dict[str, Any]]) -> pd.DataFrame:
        return pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    for batch in batches:
        for archive in batch["archive"]:
            files, path = FileSystem.from_uri(archive)
            found = []
            with files.open_input_stream(path, compression=None) as stream:
                for offset, content in archive_members(stream):
                    found.append({"archive": archive, "offset": offset} | parse_record(content))
                    if len(found) == 10_000:
                        yield table_of(found)
                        found = []
            yield table_of(found)


class LoserTree:
    """Merges sorted iterators; each step replays one path of the tournament.

    Inner nodes hold the loser of their match, node 0 the overall winner.
    """

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs, k = runs, len(runs)
        self.heads = [next(r, None) for r in runs]
        self.tree = [0] * k
        winners = [0] * k + list(range(k))
        for node in range(k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.tree[node] = (a, b) if self._before(a, b) else (b, a)
        if k:
            self.tree[0] = winners[1]

    def _before(self, a: int, b: int) -> bool:
        """An ended run loses every match."""
        return self.heads[b] is None or (self.heads[a] is not None and self.heads[a] <= self.heads[b])

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.tree[0]]) is not None:
            yield head
            winner = self.tree[0]
            self.heads[winner] = next(self.runs[winner], None)
            node = (winner + len(self.runs)) // 2
            while node:
                if not self._before(winner, self.tree[node]):
                    winner, self.tree[node] = self.tree[node], winner
                node //= 2
            self.tree[0] = winner


def _merge_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index entries of one key range, run after run, in global order."""
    runs: dict[str, list[pd.DataFrame]] = {}
    for batch in batches:
        for archive, part in batch.groupby("archive", sort=False):
            runs.setdefault(archive, []).append(part)
    parts = [pd.concat(p, ignore_index=True) for p in runs.values()]
    if not parts:
        return
    starts = pd.Series([0, *(len(p) for p in parts)]).cumsum()

    def entries(part: pd.DataFrame, start: int) -> Iterator[tuple]:
        ids = part["page_id"].fillna(-(2**63)).astype("int64")
        return zip(part["url_key"], part["captured_at"], ids, range(start, start + len(part)))

    everything = pd.concat(parts, ignore_index=True)
    yield everything.iloc[[e[-1] for e in LoserTree([entries(p, s) for p, s in zip(parts, starts)])]]


def write_archives(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a WARC record per row of ``pages`` and return the index runs, each sorted by URL key and time.

    Of the pages with equal payloads of at least ``least_revisit_bytes`` the one of
    the smallest id keeps the payload. Pages without a ``captured_at`` column count
    as captured now.
    """
    now = F.lit(datetime.now(UTC).replace(microsecond=0))
    time = F.coalesce("captured_at", now) if "captured_at" in pages.columns else now
    captures = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), time.cast("timestamp").alias("captured_at"), url_key(F.col("url")).alias("url_key")
    ).withColumn("digest", sha1_base32(F.col("html").cast("binary")))
    first = stored(captures.groupBy("digest").agg(F.min("page_id").alias("first_page")), "payloads")
    repeats = (F.octet_length("html") >= least_revisit_bytes) & (F.col("page_id") != F.col("first_page"))
    planned = captures.join(first, "digest").withColumn("refers_to", F.when(repeats, F.col("first_page")).cast("string")).drop("first_page")
    return stored(planned.sortWithinPartitions(*ORDER).mapInPandas(_archive_writer(run_folder(pages.sparkSession, "archives")), INDEX), "capture_runs")


def capture_histories(runs: DataFrame) -> DataFrame:
    """All index entries in the order of URL key, time and page, which ``position`` follows."""
    ranges = max(1, int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return runs.repartitionByRange(ranges, *ORDER).sortWithinPartitions("archive", *ORDER).mapInPandas(_merge_runs, INDEX).withColumn(
        "position", F.monotonically_increasing_id()
    )


def read_archives(runs: DataFrame) -> DataFrame:
    """Every record of the archives that ``runs`` names, with size and digest of its full payload."""
    archives = stored(runs.select("archive").distinct(), "archive_names")
    return archives.repartitionByRange(max(1, archives.count()), "archive").mapInPandas(_read_archives, RECORDS)


def archived(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, url_key, position) per row of ``pages``.

    What the archives hold after they were written and read back. ``position``
    orders the captures by URL key and time.

    Null html is an empty payload, and a null URL an empty target. A repeated row
    is a second record of its page. Other columns are ignored.
    """
    runs = write_archives(pages, least_revisit_bytes)
    records = stored(read_archives(runs).drop("page_id"), "archive_records")
    return capture_histories(runs).join(records, ["archive", "offset"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "position"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The WARC record of each stored page."""
    return archived(table(spark, folder, "pages"))
