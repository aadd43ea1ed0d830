"""Web archives as seekable Zstandard bundles.

A bundle is the content of one ``.warc.zst`` file: WARC records grouped into frames that
decompress independently, then a skippable frame with the seek table of the Zstandard
seekable format (compressed and decompressed size of every frame).  An index maps each
record identifier to its frame and its offset inside the decompressed frame, so a single
record costs one small frame to read.

Bundles are rows of a table that Spark writes, which makes the archive safe against lost or
repeated tasks on any storage; ``data`` of a row is the file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdq.sources.storage import stored

# Zstandard seekable format: magic of the skippable frame, and of the footer that ends it.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUNDLE = ("bundle string, data binary, "
           "records array<struct<record_id: bigint, frame: int, start: int, length: int>>")


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_bytes: int = 1000) -> DataFrame:
    """``record_id, url, payload, digest, refers_to`` for every page.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest id keeps
    its payload and the others refer to it; smaller payloads are always kept.  Null payloads
    count as empty.  Rows that repeat an id keep their payload alike.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = stored(rows.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
                    .agg(F.max("record_id").alias("original"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "warc-copies")
    refers = F.when(F.col("record_id") != F.col("original"), F.col("original"))
    return rows.join(copies, "digest", "left").select(
        "record_id", "url", "payload", "digest", refers.alias("refers_to"))


def warc_record(record_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response, or a revisit that keeps only the HTTP header."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:record:{'' if record_id is None else record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame, from (compressed, decompressed) sizes."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body += struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(data: bytes) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame, read from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard bundle")
    sizes = [a for a, _ in struct.iter_unpack("<II", data[-9 - 8 * count:-9])]
    return [(sum_before, size) for sum_before, size in zip(_running(sizes), sizes)]


def _running(sizes: list[int]) -> Iterator[int]:
    total = 0
    for size in sizes:
        yield total
        total += size


def write_bundles(records: DataFrame, frame_bytes: int = 1 << 18, bundle_bytes: int = 1 << 23,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pack the rows of ``with_revisits`` into bundles of about ``bundle_bytes``.

    ``date`` is the time of the crawl.  A record is never split; a longer one has a frame of
    its own.
    """
    def pack(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        part, bundles = TaskContext.get().partitionId(), 0
        frame, data, sizes, index = bytearray(), bytearray(), [], []

        def end_frame() -> None:
            if frame:
                packed = compressor.compress(bytes(frame))
                sizes.append((len(packed), len(frame)))
                data.extend(packed)
                frame.clear()

        def end_bundle() -> pd.DataFrame:
            end_frame()
            row = pd.DataFrame({"bundle": [f"part-{part:05d}-{bundles:05d}.warc.zst"],
                                "data": [bytes(data) + seek_table(sizes)],
                                "records": [list(index)]})
            for full in (data, sizes, index):
                full.clear()
            return row

        for batch in pages:
            refers = batch["refers_to"].astype("Int64")
            ids = batch["record_id"].astype("Int64")
            for i, url, payload, digest, to in zip(ids, batch["url"], batch["payload"],
                                                   batch["digest"], refers):
                i, to = (None if pd.isna(x) else int(x) for x in (i, to))
                record = warc_record(i, url, payload, digest, to, date)
                index.append({"record_id": i, "frame": len(sizes), "start": len(frame),
                              "length": len(record)})
                frame.extend(record)
                if len(frame) >= frame_bytes:
                    end_frame()
                if len(data) >= bundle_bytes:
                    yield end_bundle()
                    bundles += 1
        if index:
            yield end_bundle()

    return records.mapInPandas(pack, _BUNDLE)


def parse_record(record: bytes) -> dict:
    """Identifier, type, payload size and digest, and reference of one WARC record.

    A response's size and digest come from its payload, which must match the digest in the
    header; a revisit has both from its headers.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response":
        if hashlib.sha1(payload).hexdigest() != digest or len(payload) != size:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")

    def number(field: str) -> int | None:
        found = re.search(r"<urn:record:(-?\d+)>", fields.get(field, ""))
        return int(found[1]) if found else None

    return {"record_id": number("WARC-Record-ID"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To")}


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles, found through the index and the seek table."""
    def unpack(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in rows:
            for data, records in zip(batch["data"], batch["records"]):
                frames, opened, found = read_seek_table(data), -1, []
                for entry in records:
                    if entry["frame"] != opened:
                        opened = entry["frame"]
                        start, size = frames[opened]
                        frame = decompressor.decompress(data[start:start + size])
                    found.append(parse_record(
                        frame[entry["start"]:entry["start"] + entry["length"]]))
                yield pd.DataFrame(found).astype({"record_id": "Int64", "refers_to": "Int64"})

    return bundles.mapInPandas(unpack, "record_id bigint, payload_bytes bigint, "
                               "payload_digest string, record_type string, refers_to bigint")


def archive(pages: DataFrame, id_col: str = "page_id", **columns: str) -> DataFrame:
    """Write ``pages`` to bundles in shared storage; returns the bundle table as stored.

    An empty table gives no bundle.
    """
    return stored(write_bundles(with_revisits(pages, id_col, **columns)), "warc-bundles")
