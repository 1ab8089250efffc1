"""Web archives of Zstandard frames: one frame per record, with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, plain or
compressed; every record after it is a frame of its own, so archives are read
and checked record by record.  Payloads that repeat are stored once and
referred to by revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.llm.shared_files import create, open_file
from metacohort.llm.text import read_table
from metacohort.session import fresh_scratch_path
from metacohort.sources.scratch import materialize

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string, problem string"


def _dictionary(samples: list[bytes], size: int = 65_536) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on ``samples``; None where they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return None


class ArchiveWriter:
    def __init__(self, stream, samples: list[bytes]):
        self.stream, dictionary = stream, _dictionary(samples)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        if dictionary:
            packed = zstandard.ZstdCompressor(level=9).compress(dictionary.as_bytes())
            stream.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)

    def write(self, headers: dict[str, str], block: bytes) -> None:
        lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
        head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
        self.stream.write(self.compressor.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"))


def frames(stream, chunk: int = 65_536) -> Iterator[bytes]:
    """The content of every frame after the dictionary."""
    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        raw = stream.read(struct.unpack("<I", start[4:])[0])
        if struct.unpack("<I", raw[:4])[0] == ZSTD_FRAME:
            raw = zstandard.ZstdDecompressor().decompress(raw)
        dictionary, start = zstandard.ZstdCompressionDict(raw), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    data = start + stream.read(chunk)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = stream.read(chunk)
            if not data:
                raise ValueError("the archive ends within a frame")
        yield b"".join(parts)
        data = frame.unused_data or stream.read(chunk)


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digits(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch("[0-9]+", value) else None


def _sha1(value: str | None) -> str | None:
    """The hex form of a ``sha1:`` digest in base 32 or hex; None for other kinds; raises for a broken one."""
    kind, _, digits = (value or "").partition(":")
    if kind.lower() != "sha1":
        return None
    raw = bytes.fromhex(digits) if len(digits) == 40 else base64.b32decode(digits.upper())
    if len(raw) != 20:
        raise ValueError(value)
    return raw.hex()


def parse_record(record: bytes) -> tuple:
    """A row of ``RECORD_SCHEMA``; ``problem`` names the first check that the record fails, else it is null.

    The payload is what follows the HTTP header in records that hold an HTTP
    message, and the whole block in others.  Lengths and digests are checked
    where a record states them; a digest it leaves out is worked out.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    headers = _headers(lines)
    length = _digits(headers.get("content-length"))
    problem = None
    if not re.fullmatch(rb"WARC/1\.[01]", version):
        problem = "version"
    elif not all(headers.get(h) for h in ("warc-record-id", "warc-type", "warc-date")):
        problem = "missing header"
    elif length is None or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        problem = "length"
    block = rest[:-4] if length is None else rest[:length]
    revisit, payload, size = headers.get("warc-type") == "revisit", block, None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _digits(_headers(http.split(b"\r\n")[1:]).get("content-length"))
    try:
        digest = _sha1(headers.get("warc-payload-digest"))
        whole = _sha1(headers.get("warc-block-digest"))
    except ValueError:
        digest = whole = None
        problem = problem or "digest"
    if whole and whole != hashlib.sha1(block).hexdigest():
        problem = problem or "digest"
    if not revisit:
        if size not in (None, len(payload)):
            problem = problem or "payload length"
        found = hashlib.sha1(payload).hexdigest()
        if digest not in (None, found):
            problem = problem or "digest"
        size, digest = len(payload) if size is None else size, digest or found
    strip = lambda name: headers[name].strip("<>") if name in headers else None
    return strip("warc-record-id"), headers.get("warc-type"), headers.get("warc-target-uri"), strip("warc-refers-to"), payload, size, digest, problem


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_archives(pages: DataFrame, min_shared_bytes: int = 1000, sample_pages: int = 200) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives and return their ``path``s.

    Of pages with the same payload of at least ``min_shared_bytes``, the one
    with the largest id holds it and the others refer to it; shorter payloads
    are stored each time.  A null payload is empty, and a page without an id
    always holds its own.  Repeated rows are written each time.  An archive's
    dictionary is trained on its first ``sample_pages`` pages.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= min_shared_bytes
    shared = rows.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
    shared = materialize(shared.where("n > 1").select("digest", "holder"), "shared_payloads")
    planned = rows.join(shared, "digest", "left").withColumn("holder", F.when(long_enough & (F.col("page_id") != F.col("holder")), F.col("holder")))
    folder = fresh_scratch_path(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = writer = None
        for f in batches:
            if writer is None and len(f):
                path, stream = create(folder, ".warc.zst")
                writer = ArchiveWriter(stream, f["payload"].head(sample_pages).tolist())
            ids = [None if x is pd.NA else int(x) for x in f["page_id"].astype("Int64").array]
            holders = [None if x is pd.NA else int(x) for x in f["holder"].astype("Int64").array]
            for page_id, url, body, digest, holder in zip(ids, f["url"], f["payload"], f["digest"], holders):
                headers = {"WARC-Type": "response" if holder is None else "revisit", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date}
                if url:
                    headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
                headers["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
                if holder is not None:
                    headers |= {"WARC-Refers-To": _record_id(holder), "WARC-Profile": SAME_PAYLOAD}
                headers["Content-Type"] = "application/http;msgtype=response"
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                writer.write(headers, http if holder is not None else http + bytes(body))
        if writer is not None:
            stream.close()
            yield pd.DataFrame({"path": [path]})

    return materialize(planned.mapInPandas(write, "path string"), "archive_paths")


def read_archives(paths: DataFrame) -> DataFrame:
    """Every record of the archives at ``path``, checked: see ``RECORD_SCHEMA``.

    ``payload`` is empty for revisits, whose ``payload_bytes`` and
    ``payload_digest`` are those of the full payload.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for f in batches:
            for path in f["path"]:
                rows, held = [], 0
                for record in frames(open_file(path)):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > 8_000_000:
                        yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    return paths.repartition(max(1, paths.count()), "path").mapInPandas(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe each as read back."""
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages")))
    number = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "problem",
    )
