"""Write web pages to dictionary-compressed WARC files and read them back.

A `.warc.zst` file begins with a skippable frame that holds a Zstandard
dictionary, built from records of that file, and goes on with one frame per
record. So any record can be opened by its offset, and small pages still compress
well. Of pages with the same payload only one is stored; the others refer to it.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woonwaarde.llm.batches import slices

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: Payloads below this size are always stored; a reference would save little.
MIN_REVISIT_BYTES = 100
#: Bytes of records that a dictionary is built from, and of the dictionary itself, at most.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10
#: Parts that the pages with one payload are spread over.
SPREAD = 64

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20


def record_id(page_id: int | None, digest: str) -> str:
    """The same name for the same page in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def make_record(page_id: int | None, url: str | None, digest: str, size: int, payload: bytes, first_id: int | None) -> bytes:
    """One WARC/1.1 record: the payload itself, or a reference to the page `first_id` that has it."""
    revisit = first_id is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        # A line end in an address would end the header early.
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Page-ID": json.dumps(page_id),
        "X-Payload-Length": str(size),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(0 if revisit else len(payload)),
    }
    if revisit:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": record_id(first_id, digest), "X-Refers-To-Page-ID": str(first_id)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + (b"" if revisit else payload) + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary trained on records; on too few or too uniform ones, their own last bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_file(out: BinaryIO, records: Iterator[bytes]) -> int:
    """Write records with a dictionary made from the first ones; returns their number."""
    first: list[bytes] = []
    held = 0
    for record in records:
        first.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    data = _dictionary(first)
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
    packer, n = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(data)), 0
    for source in (first, records):
        for record in source:
            out.write(packer.compress(record))
            n += 1
    return n


def read_file(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and payload of each record of a file; holds one record at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the file doesn't begin with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    with unpacker.stream_reader(source, read_across_frames=True, read_size=_READ_BYTES) as stream:
        held = bytearray()

        def fill(n: int) -> bool:
            while len(held) < n:
                more = stream.read(_READ_BYTES)
                if not more:
                    return False
                held.extend(more)
            return True

        while fill(1):
            while (end := held.find(b"\r\n\r\n")) < 0:
                if not fill(len(held) + 1):
                    raise ValueError("a record's header is cut off")
            version, *lines = held[:end].decode().split("\r\n")
            if version != "WARC/1.1":
                raise ValueError(f"not a WARC/1.1 record: {version[:40]!r}")
            head = dict(line.split(": ", 1) for line in lines)
            after = end + 4 + int(head["Content-Length"])
            if not fill(after + 4):
                raise ValueError("a record's payload is cut off")
            payload = bytes(held[end + 4 : after])
            del held[: after + 4]
            yield head, payload


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add `payload_digest`, `payload_bytes` and `first_id`, the smallest `page_id` with the same payload (null: this page stores it).

    Pages with one payload are spread over parts, so that none gathers in one task.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    rows = rows.withColumn("part", F.expr(f"pmod(xxhash64(page_id), {SPREAD})"))
    parts = rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest", "part").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    firsts = parts.groupBy("payload_digest").agg(F.min("first_id").alias("first_id"), F.sum("n").alias("n")).where("n > 1").drop("n")
    known = parts.select("payload_digest", "part").join(firsts, "payload_digest")
    joined = rows.join(known, ["payload_digest", "part"], "left")
    return joined.withColumn("first_id", F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first_id")), F.col("first_id"))).drop("part")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page into `.warc.zst` files in `folder`, one file per task; returns `path` and `n_records` of each.

    Needs `page_id`, `url` and `html`. `folder` is a new folder that all executors
    can reach. A null html is an empty payload. Of pages with equal payloads of at
    least 100 bytes the one with the smallest `page_id` stores it; rows that repeat
    that `page_id` store it too. A task that runs again replaces its own file.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        path = f"{base}/pages-{task.partitionId():06d}.warc.zst"
        begun = f"{path}.{task.taskAttemptId()}.part"

        def records() -> Iterator[bytes]:
            for batch in batches:
                for piece in slices(iter([batch]), "html"):
                    for row in piece.to_pylist():
                        yield make_record(row["page_id"], row["url"], row["payload_digest"], row["payload_bytes"], row["html"].encode(), row["first_id"])

        source = records()
        first = next(source, None)
        if first is None:
            return

        def chained() -> Iterator[bytes]:
            yield first
            yield from source

        store.create_dir(base, recursive=True)
        with store.open_output_stream(begun, compression=None) as out:
            n = write_file(out, chained())
        store.move(begun, path)
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return with_first_copies(pages).mapInArrow(work, "path string, n_records long")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read the records of `files` (a `path` each, as `write_archives` returns them for `folder`).

    Returns `page_id`, `url`, `record_type`, `payload_bytes`, `payload_digest`,
    `refers_to` and `payload` (binary; null for a revisit, whose payload is that of
    the page `refers_to`).
    """
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as source:
                    rows, held = [], 0
                    for head, payload in read_file(source):
                        revisit = head["WARC-Type"] == "revisit"
                        rows.append((json.loads(head["X-Page-ID"]), head["WARC-Target-URI"], head["WARC-Type"], int(head["X-Payload-Length"]),
                                     head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["X-Refers-To-Page-ID"]) if revisit else None, None if revisit else payload))
                        held += len(payload) + 200
                        if held > _READ_BYTES * 4:
                            yield _batch(rows, names, kinds)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows, names, kinds)

    return files.select("path").repartition("path").mapInArrow(
        work, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
