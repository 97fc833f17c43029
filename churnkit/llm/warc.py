"""Archive pages as WARC records in seekable Zstandard bundles, and read them back.

A bundle is a file of independent Zstandard frames with a few records each and
a seek table in its last frame, in the public seekable format that ordinary
Zstandard readers skip. An index maps every record to its bundle, frame and
offset in that frame, so one record costs one frame's decompression. Records
that repeat an earlier payload only refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.session import checkpoint_dir, checkpointed

SEEK_TABLE, SEEK_FOOTER = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, position long, length long"


class BundleWriter:
    """Appends records to frames of about ``frame_bytes``, and the seek table at the end."""

    def __init__(self, out, frame_bytes: int):
        self.out, self.frame_bytes = out, frame_bytes
        self.frames: list[tuple[int, int]] = []  # compressed and plain size
        self.pending: list[bytes] = []
        self.filled = 0
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its offset there."""
        if self.filled and self.filled + len(record) > self.frame_bytes:
            self.flush()
        place = len(self.frames), self.filled
        self.pending.append(record)
        self.filled += len(record)
        return place

    def flush(self) -> None:
        if self.pending:
            packed = self.packer.compress(b"".join(self.pending))
            self.out.write(packed)
            self.frames.append((len(packed), self.filled))
            self.pending, self.filled = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_FOOTER)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)


def frame_ranges(file) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the seek table at the file's end."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEK_FOOTER:
        raise ValueError("no seek table")
    file.seek(end - 9 - 8 * count)
    ranges, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        ranges.append((start, packed))
        start += packed
    return ranges


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record; a revisit names the record that holds its payload and has no body."""
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if refers_to is not None:
        payload = b""
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: {record_id(refers_to)}")
    headers.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(headers).encode("utf-8") + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers and body."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def payload_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("html", F.lit("")), 256)).alias("digest")


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload another page with a smaller id has too."""
    digests = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes).select("page_id", payload_digest())
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    return digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_bundles(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 100, frame_bytes: int = 1 << 20) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC bundles below ``folder`` and return their index.

    ``folder`` is a URI that all executors reach; by default a new folder in the
    cluster's shared checkpoint folder. A task writes one bundle under a name of
    its own. If it is repeated, only the bundle of the attempt that ended well is
    in the index; readers go by the index. The payload is the html in UTF-8,
    nothing for null. Of pages with equal payloads of at least
    ``min_revisit_bytes`` the one with the smallest id holds it. Pages without an
    id are left out, since nothing could refer to them.
    """
    folder = folder or f"{checkpoint_dir(pages.sparkSession).rstrip('/')}/warc/{uuid.uuid4().hex}"
    rows = pages.where("page_id is not null").select("page_id", "url", "html")
    # Rows that share an id can have different payloads, so the id alone doesn't tell which one is a revisit.
    rows = rows.select("*", payload_digest()).join(revisits(rows, min_revisit_bytes), ["page_id", "digest"], "left").drop("digest")
    rows = rows.withColumn("refers_to", F.col("refers_to").cast("string"))  # pandas rounds large numbers beside a null

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        places = []
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            bundle = BundleWriter(out, frame_bytes)
            for batch in batches:
                for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                    payload = (html or "").encode("utf-8")
                    refers_to = None if pd.isna(refers_to) else int(refers_to)
                    record = warc_record(page_id, url, payload, hashlib.sha256(payload).hexdigest(), refers_to)
                    places.append((page_id, f"{folder}/{name}", *bundle.add(record), len(record)))
            bundle.close()
        yield pd.DataFrame(places, columns=["page_id", "bundle", "frame", "position", "length"])

    return checkpointed(rows.mapInPandas(written, INDEX))


def read_records(index: DataFrame) -> DataFrame:
    """Every record of ``index`` as it stands in the bundles, with the payload's digest computed anew.

    A revisit's payload is that of the record it refers to: its length comes from
    there. Frames are spread over the tasks, and each is decompressed once.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for bundle, own in batch.groupby("bundle"):
                store, path = fs.FileSystem.from_uri(bundle)
                with store.open_input_file(path) as file:
                    ranges = frame_ranges(file)
                    for frame, records in own.groupby("frame"):
                        start, size = ranges[frame]
                        file.seek(start)
                        plain = zstandard.ZstdDecompressor().decompress(file.read(size))
                        for position, length in zip(records["position"], records["length"]):
                            headers, body = parse_record(plain[position : position + length])
                            kind, refers_to = headers["WARC-Type"], headers.get("WARC-Refers-To")
                            digest = hashlib.sha256(body).hexdigest() if kind == "response" else headers["WARC-Payload-Digest"][7:]
                            page_id = int(headers["WARC-Record-ID"][10:-1])
                            own_bytes = len(body) if kind == "response" else None
                            rows.append((page_id, kind, refers_to and int(refers_to[10:-1]), headers["WARC-Target-URI"], digest, own_bytes))
            columns = ["page_id", "record_type", "refers_to", "url", "payload_digest", "own_bytes"]
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    schema = "page_id long, record_type string, refers_to long, url string, payload_digest string, own_bytes long"
    by_frame = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "position")
    records = checkpointed(by_frame.mapInPandas(read, schema))
    held = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("own_bytes").alias("referred")
    )
    payload = ["refers_to", "payload_digest"]
    held = held.join(records.select(payload).distinct(), payload, "left_semi").dropDuplicates(payload)
    return records.join(held, payload, "left").select(
        "page_id", "record_type", "refers_to", "url", F.coalesce("own_bytes", "referred").alias("payload_bytes"), "payload_digest"
    )
