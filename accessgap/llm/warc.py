"""Web archives as seekable Zstandard bundles.

Every task writes its pages as WARC records into bundles. A bundle is a row of independent Zstandard frames, each holding
a group of records, and ends with a seek table: a skippable frame with the compressed and plain size of each frame. The
index maps a record to its bundle, its frame and its place in the frame, so one record costs one frame to read.
A page whose payload another page has already is a revisit record, which names that page instead of repeating it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.common import read, small_batches
from accessgap.session import cut_lineage, scratch_path

FRAMES_PER_TASK = 64
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
# The public seekable format: magic numbers of the skippable frame and of its footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT = 100


def record(row, date: str) -> bytes:
    """A WARC record of a page: an HTTP response, or a revisit without payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    revisit = not pd.isna(row.refers_to)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row.id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {''.join((row.url or 'about:blank').split())}",
            f"WARC-Payload-Digest: sha256:{row.digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row.refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = http if revisit else http + row.payload
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """A file of frames that is being written; `index` gets (id, frame, offset in frame, length) of each record."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        fs, path = pyarrow.fs.FileSystem.from_uri(folder)
        self.file = fs.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.frame = bytearray()
        self.index: list[tuple] = []
        self.size = 0

    def add(self, key, data: bytes) -> None:
        self.index.append((key, len(self.frames), len(self.frame), len(data)))
        self.frame += data
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.frame:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
            self.file.write(packed)
            self.frames.append((len(packed), len(self.frame)))
            self.size += len(packed)
            self.frame = bytearray()

    def close(self) -> pd.DataFrame:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        return pd.DataFrame(self.index, columns=["id", "frame", "offset", "length"]).assign(bundle=self.name)


def frame_starts(file) -> list[tuple[int, int]]:
    """(start, compressed size) of each frame, from the seek table at the end of an open bundle."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table: the bundle is incomplete or in another format")
    file.seek(end - 9 - 8 * count)
    table, starts, at = file.read(8 * count), [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        starts.append((at, packed))
        at += packed
    return starts


def parsed_records(data: bytes) -> Iterator[dict]:
    """The records of a frame: their headers, with the payload under `payload`."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4:end + 4 + int(headers["Content-Length"])]
        yield headers | {"payload": block[block.index(b"\r\n\r\n") + 4:]}
        at = end + 4 + len(block) + 4


def with_references(pages: DataFrame) -> DataFrame:
    """(id, url, payload, digest, refers_to) from rows of (id, url, html): where the same payload is first found.

    refers_to is the smallest id with the same payload, or null for that page itself and for payloads under 100 bytes.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = rows.where(F.length("payload") >= LEAST_REVISIT).groupBy(F.col("digest").alias("_digest")).agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    joined = rows.join(firsts, F.col("digest") == F.col("_digest"), "left")
    return joined.select("id", "url", "payload", "digest", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page into bundles in `folder`, and return the index (id, bundle, frame, offset, length).

    `folder` is shared by all executors. Keys are integers. Null html is an empty payload. A task that runs again writes
    bundles of other names; those that the index doesn't name are left-overs of lost tasks.
    """
    small_batches(pages.sparkSession, 500)
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                bundle = bundle or Bundle(folder)
                bundle.add(row.id, record(row, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    rows = with_references(pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.col(html).alias("html")))
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")})  # pandas has no large numbers beside nulls
    index = rows.mapInPandas(write, "id string, frame long, offset long, length long, bundle string")
    return cut_lineage(index.withColumn("id", F.col("id").cast("long")), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """(id, url, record_type, refers_to, digest, payload) of every record in the bundles that the index names.

    Each frame is read on its own, so large bundles are shared by several tasks. A revisit has an empty payload.
    """
    def open_frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, frames in batch.groupby("bundle"):
                with fs.open_input_file(f"{path}/{name}") as file:
                    starts = frame_starts(file)
                    for frame in frames["frame"]:
                        file.seek(starts[frame][0])
                        rows = parsed_records(zstandard.ZstdDecompressor().decompress(file.read(starts[frame][1])))
                        yield pd.DataFrame([(page_of(r["WARC-Record-ID"]), r["WARC-Target-URI"], r["WARC-Type"],
                                             page_of(r.get("WARC-Refers-To")), r["WARC-Payload-Digest"].split(":")[1], r["payload"])
                                            for r in rows], columns=["id", "url", "record_type", "refers_to", "digest", "payload"])

    frames = cut_lineage(index.select("bundle", "frame").distinct(), "frames")
    # The list of frames is tiny beside what they hold, so their number decides on that of tasks.
    tasks = max(frames.count() // FRAMES_PER_TASK, index.sparkSession.sparkContext.defaultParallelism)
    found = frames.repartition(tasks, "bundle", "frame").mapInPandas(
        open_frames, "id string, url string, record_type string, refers_to string, digest string, payload binary")
    return found.withColumns({c: F.col(c).cast("long") for c in ("id", "refers_to")})


def page_of(record_id: str | None) -> str | None:
    """The page's key in a record's id."""
    value = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return value if value.lstrip("-").isdigit() else None


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what was found of each page's payload."""
    folder = scratch_path(spark, f"archives-{uuid.uuid4().hex}")
    found = read_archives(write_archives(read(spark, data_dir, "pages"), folder), folder).select(
        "id", "record_type", "refers_to", F.length("payload").cast("long").alias("own_bytes"), F.sha2("payload", 256).alias("own_digest"))
    found = cut_lineage(found, "archive-records")
    responses = found.where("record_type = 'response'").select(F.col("id").alias("_id"), "own_bytes", "own_digest").dropDuplicates(["_id"])
    of = F.coalesce("refers_to", "id")
    return found.drop("own_bytes", "own_digest").join(responses, of == F.col("_id"), "left").select(
        F.col("id").alias("page_id"), F.col("own_bytes").alias("payload_bytes"), F.col("own_digest").alias("payload_digest"), "record_type", "refers_to")
