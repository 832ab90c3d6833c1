"""Web archives (WARC) with a two-level capture index.

Tasks write compressed records to archive files in the shared folder.  The index
sorts captures by reversed host and path, compresses them in blocks, and ends
every index file with the first key of each block.  A lookup finds the file,
then the block by binary search, and reads only that block and the records.

A null page is an empty one; a null url has the empty key.  Captures of one url
are all found; repeated rows are captures of their own, and so are rows without
an id.  These revisit a page with an id where one has the same payload, and are
responses otherwise.  An empty table writes no archives.  Other columns are
ignored.  Executors reach the folder through pyarrow's file systems.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesflow.llm.common import file_system, stored
from salesflow.session import new_run_dir

#: Payloads from this size on are stored once, and captures in one block.
SHARED_BYTES, BLOCK = 1000, 1000
#: Ids travel as text, which keeps them whole beside missing ones.
CAPTURES = "key string, page_id string, archive string, position long, length long"


def sort_key(url: str | None) -> str:
    """``org,example,www)/path?query`` for a url, so that a site's captures are neighbours."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return scheme
    cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member that holds a response, or a revisit of another page's response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id or ''}>",
        f"WARC-Target-URI: {(url or '').encode('unicode_escape').decode()}", f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_record(raw: bytes) -> dict:
    """Type, ids and payload of a record; a revisit has no payload."""
    head, _, block = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    refers = fields.get("WARC-Refers-To")
    return {
        "page_id": fields["WARC-Record-ID"][10:-1] or None, "record_type": fields["WARC-Type"],
        "refers_to": refers[10:-1] if refers else None, "digest": fields["WARC-Payload-Digest"][5:],
        "payload": None if refers else body,
    }


def write_archives(folder: str):
    """Writes each partition to an archive of its own; a repeated task writes a new file."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, name, at = None, f"{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            found = []
            for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                if out is None:
                    store, path = file_system(folder)
                    store.create_dir(path)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                raw = record(page_id, url, (html or "").encode(), refers_to)
                out.write(raw)
                found.append((sort_key(url), page_id, name, at, len(raw)))
                at += len(raw)
            yield pd.DataFrame(found, columns=["key", "page_id", "archive", "position", "length"])
        if out is not None:
            out.close()

    return run


def write_index(folder: str):
    """Writes sorted captures in compressed blocks, with the blocks' first keys at the end of the file."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines, directory, at, out, name, last = [], [], 0, None, f"{uuid.uuid4().hex}.index", ""

        def flush() -> None:
            nonlocal at, lines
            raw = zlib.compress(json.dumps(lines).encode())
            out.write(raw)
            directory.append((lines[0][0], at, len(raw)))
            at += len(raw)
            lines = []

        for batch in batches:
            for line in batch[["key", "page_id", "archive", "position", "length"]].itertuples(index=False, name=None):
                if out is None:
                    store, path = file_system(folder)
                    store.create_dir(path)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                lines.append(line)
                last = line[0]
                if len(lines) == BLOCK:
                    flush()
        if out is not None:
            if lines:
                flush()
            raw = zlib.compress(json.dumps(directory).encode())
            out.write(raw)
            out.close()
            yield pd.DataFrame([(directory[0][0], last, name, at, len(raw))], columns=["first", "last", "file", "position", "length"])

    return run


def _part(source, position: int, length: int) -> bytes:
    source.seek(position)
    return source.read(length)


def deal_keys(files):
    """Pairs every key with the sorted index files that may hold it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key in batch["key"]:
                at = bisect.bisect_left(files.value, key, key=lambda file: file[1])
                while at < len(files.value) and files.value[at][0] <= key:
                    found.append((key, *files.value[at][2:]))
                    at += 1
            yield pd.DataFrame(found, columns=["key", "file", "position", "length"])

    return run


def find_captures(folder: str):
    """Looks up sorted keys in the index files they are dealt to."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, source, directory, firsts, block, lines = None, None, [], [], -1, []
        for batch in batches:
            found = []
            for key, file, position, length in zip(batch["key"], batch["file"], batch["position"], batch["length"]):
                if file != name:
                    store, path = file_system(folder)
                    name, source, block = file, store.open_input_file(f"{path}/{file}"), -1
                    directory = json.loads(zlib.decompress(_part(source, position, length)))
                    firsts = [entry[0] for entry in directory]
                at = max(bisect.bisect_left(firsts, key) - 1, 0)
                while at < len(directory) and firsts[at] <= key:
                    if at != block:
                        block, lines = at, json.loads(zlib.decompress(_part(source, *directory[at][1:])))
                    low = bisect.bisect_left(lines, key, key=lambda line: line[0])
                    found += lines[low:bisect.bisect_right(lines, key, key=lambda line: line[0])]
                    at += 1
            yield pd.DataFrame(found, columns=["key", "page_id", "archive", "position", "length"])

    return run


def read_archives(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = source = None
        for batch in batches:
            found = []
            for archive, position, length in zip(batch["archive"], batch["position"], batch["length"]):
                if archive != name:
                    store, path = file_system(folder)
                    name, source = archive, store.open_input_file(f"{path}/{archive}")
                found.append(read_record(_part(source, position, length)))
            yield pd.DataFrame(found, columns=["page_id", "record_type", "refers_to", "digest", "payload"])

    return run


def _digest() -> Column:
    """The digest of a payload that is long enough to be shared, else null."""
    raw = F.coalesce("html", F.lit("")).cast("binary")
    return F.when(F.length(raw) >= SHARED_BYTES, F.sha1(raw))


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``digest`` of payloads that a later page repeats, and the page that they refer to."""
    long_ = pages.select("page_id", _digest().alias("digest")).filter("digest IS NOT NULL")
    latest = long_.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return long_.join(latest, "digest").filter("NOT page_id <=> refers_to").select("page_id", "digest", "refers_to").distinct()


@F.pandas_udf(StringType())
def _sort_keys(urls: pd.Series) -> pd.Series:
    return urls.map(sort_key)


class Archive:
    """Archives of pages in a folder, with their index."""

    def __init__(self, pages: DataFrame, folder: str | None = None) -> None:
        self.folder = folder or new_run_dir(pages.sparkSession, "archive")
        rows, later = pages.select("page_id", "url", "html", _digest().alias("digest")).alias("rows"), revisits(pages).alias("later")
        same = F.col("rows.page_id").eqNullSafe(F.col("later.page_id")) & (F.col("rows.digest") == F.col("later.digest"))
        rows = rows.join(later, same, "left").select(
            F.col("rows.page_id").cast("string").alias("page_id"), "url", "html", F.col("refers_to").cast("string").alias("refers_to"))
        captures = stored(rows.mapInPandas(write_archives(self.folder), CAPTURES), "archive-captures")
        ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
        self.files = stored(ordered.mapInPandas(write_index(self.folder), "first string, last string, file string, position long, length long"), "archive-index")

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Where the captures of all given urls (``url``) are."""
        keys = urls.select(_sort_keys("url").alias("key")).distinct()
        # One row per index file, of which there are as many as shuffle partitions.
        files = self.files.orderBy("first", "last").select("first", "last", "file", "position", "length").collect()
        shared = urls.sparkSession.sparkContext.broadcast([tuple(file) for file in files])
        dealt = keys.mapInPandas(deal_keys(shared), "key string, file string, position long, length long")
        ordered = dealt.repartition("file").sortWithinPartitions("file", "key").select("key", "file", "position", "length")
        return ordered.mapInPandas(find_captures(self.folder), CAPTURES)

    def read(self, captures: DataFrame) -> DataFrame:
        """The records at the given places."""
        ordered = captures.repartitionByRange("archive", "position").sortWithinPartitions("archive", "position")
        records = ordered.mapInPandas(
            read_archives(self.folder), "page_id string, record_type string, refers_to string, digest string, payload binary")
        return records.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archived_pages(pages: DataFrame) -> DataFrame:
    """Every page as read back from its archive, with the size and digest of its full payload."""
    archive = Archive(pages)
    records = archive.read(archive.lookup(pages.select("url")))
    records = stored(records.select(
        "page_id", "record_type", "refers_to", "digest", F.length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1")), "archive-records")
    # Rows may share an id; those with the same payload are one original.
    full = records.filter(F.col("refers_to").isNull() & (F.col("bytes") >= SHARED_BYTES)).select(
        F.col("page_id").alias("refers_to"), "digest", F.col("bytes").alias("full_bytes"), F.col("sha1").alias("full_sha1")).distinct()
    return records.join(full, ["refers_to", "digest"], "left").select(
        "page_id", F.coalesce("bytes", "full_bytes").alias("payload_bytes"), F.coalesce("sha1", "full_sha1").alias("payload_digest"), "record_type", "refers_to")
