"""Converting legacy ARC archives to WARC, and reading WARC archives.

An ARC file begins with a version block, whose last line names the fields of
all record headers (version 1 has five, version 2 has ten).  A record is one
header line, then as many bytes as it declares.  The converter gives each record
what WARC asks for:

- an identifier, derived from the archive's name and the record's position, so
  that a repeated task writes the same;
- the capture time in ISO form;
- a type: response for web captures, else resource;
- SHA-256 digests of payload and block.

Of captures with the same payload, the one with the smallest capture number
stays a response and the others become revisits that refer to it.  Payloads
under ``MIN_SHARED`` bytes are never shared.  The capture number is taken from an
HTTP header that the caller names; captures without one come last.

Archives are read twice: first for digests, so that only short rows are grouped
and joined, then to write.  Spark's text writer stores the result, since WARC
records all end with the same four bytes; each file is one gzip stream.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abundance.llm.tables import ship, stored

MIN_SHARED = 100
RECORD_END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LAST = (1 << 63) - 1
FLUSH_BYTES = 4 << 20


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of each archive in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")


@dataclass
class Capture:
    """A record of either format, with its HTTP header apart from the payload."""

    fields: dict[str, str]
    http: bytes
    payload: bytes
    headers: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, fields: dict[str, str], block: bytes) -> Capture:
        if not block.startswith(b"HTTP/"):
            return cls(fields, b"", block)
        head, _, payload = block.partition(b"\r\n\r\n")
        return cls(fields, head + b"\r\n\r\n", payload, header_fields(head))


def header_fields(head: bytes) -> dict[str, str]:
    """Names in lower case and values of ``Name: value`` lines."""
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _exactly(stream: io.BufferedIOBase, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise ValueError(f"archive ends within a record: {len(data)} of {size} bytes")
    return data


def read_arc(content: bytes) -> Iterator[Capture]:
    """The captures of an ARC file; its version block only tells how to read them."""
    names: list[str] = []
    with gzip.open(io.BytesIO(content)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
            block = _exactly(stream, int(values[-1]))
            if not names:
                names = [n.lower() for n in block.decode("utf-8", "replace").splitlines()[1].split(" ")]
                continue
            if len(values) != len(names):
                raise ValueError(f"record header has {len(values)} fields, the version block names {len(names)}")
            yield Capture.of(dict(zip(names, values)), block)


def read_warc(content: bytes) -> Iterator[Capture]:
    with gzip.open(io.BytesIO(content)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            head = [line]
            while (line := stream.readline()).strip():
                head.append(line)
            fields = header_fields(b"".join(head))
            yield Capture.of(fields, _exactly(stream, int(fields["content-length"])))


def record_id(path: str, position: int) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{path.rpartition('/')[2]}#{position}").urn


def warc_record(capture: Capture, path: str, position: int, number: int | None,
                original: tuple[str, int, int] | None) -> bytes:
    """A WARC record without its end.  ``original``: path, position and number of an equal capture."""
    stamp = capture.fields["archive-date"].ljust(14, "0")
    uri = capture.fields["url"]
    kind = "revisit" if original else "response" if uri.startswith("http") or capture.http else "resource"
    block = capture.http if original else capture.http + capture.payload
    lines = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id(path, position)}>",
        "WARC-Date": f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
        "WARC-Target-URI": uri,
        "WARC-IP-Address": capture.fields.get("ip-address", "0.0.0.0"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(capture.payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response" if capture.http else capture.fields.get("content-type", ""),
        "Content-Length": str(len(block)),
        "X-Payload-Length": str(len(capture.payload)),
    }
    if number is not None:
        lines["X-Capture-Number"] = str(number)
    if original:
        lines |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{record_id(*original[:2])}>",
                  "X-Refers-To-Capture-Number": str(original[2])}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def _number(capture: Capture, header: str) -> int | None:
    text = capture.headers.get(header.lower(), "")
    return int(text) if text.lstrip("-").isdigit() else None


def _rows(schema: str, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Batches of about ``FLUSH_BYTES`` of text or bytes."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [(n, kinds[k]) for n, k in (f.split(" ") for f in schema.split(", "))]
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else [[]] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])

    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, bytes))
        if size >= FLUSH_BYTES:
            yield batch()
            held, size = [], 0
    yield batch()


def catalogue(archives: DataFrame, number_header: str) -> DataFrame:
    """Where each capture of the ARC files is, its number, and its payload's digest and size."""
    schema = "path string, position long, number long, digest string, size long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(schema, (
            (path.as_py(), i, _number(c, number_header), hashlib.sha256(c.payload).hexdigest(), len(c.payload))
            for b in batches for path, content in zip(b.column("path"), b.column("content"))
            for i, c in enumerate(read_arc(content.as_py()))))

    return archives.mapInArrow(run, schema)


def find_revisits(captures: DataFrame) -> DataFrame:
    """For each archive, its captures whose payload an earlier capture has too."""
    rank = F.struct(F.coalesce("number", F.lit(LAST)).alias("number"), "path", "position")
    shared = captures.where(F.col("size") >= MIN_SHARED)
    originals = shared.groupBy("digest").agg(F.min(rank).alias("original"), F.count("*").alias("n")).where("n > 1")
    return (
        shared.withColumn("rank", rank).join(originals, "digest").where("rank != original")
        .groupBy("path").agg(F.collect_list(F.struct("position", "original")).alias("revisits"))
    )


def convert(archives: DataFrame, folder: str, number_header: str) -> None:
    """Write WARC archives with the captures of ARC archives (``read_archives``) to ``folder``."""
    ship(archives.sparkSession)
    revisits = find_revisits(stored(catalogue(archives, number_header), "captures"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[bytes]]:
            for b in batches:
                for path, content, found in zip(*(b.column(c) for c in ("path", "content", "revisits"))):
                    name = path.as_py()
                    known = {r["position"]: r["original"] for r in found.as_py() or ()}
                    for i, c in enumerate(read_arc(content.as_py())):
                        o = known.get(i)
                        yield (warc_record(c, name, i, _number(c, number_header),
                                           o and (o["path"], o["position"], o["number"])),)
        yield from _rows("record binary", records())

    records = archives.join(revisits, "path", "left").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string").alias("value")).write.text(
        folder, compression="gzip", lineSep=RECORD_END)


def read_records(archives: DataFrame) -> DataFrame:
    """One row for each record of the WARC archives.

    Payloads are checked against their digests.  A revisit has the length and
    digest of the payload that it stands for, and ``refers_to``: the number of the
    capture that has it.
    """
    ship(archives.sparkSession)
    schema = ("record_id string, uri string, date string, number long, record_type string, payload_bytes long, "
              "payload_digest string, refers_to long")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            for content in b.column("content"):
                for c in read_warc(content.as_py()):
                    get = c.fields.get
                    digest = get("warc-payload-digest", "").removeprefix("sha256:")
                    if get("warc-type") != "revisit" and hashlib.sha256(c.payload).hexdigest() != digest:
                        raise ValueError(f"payload of {get('warc-record-id')} differs from its digest")
                    number, other = get("x-capture-number"), get("x-refers-to-capture-number")
                    yield (get("warc-record-id"), get("warc-target-uri"), get("warc-date"), number and int(number),
                           get("warc-type"), int(get("x-payload-length")), digest, other and int(other))

    return archives.mapInArrow(lambda batches: _rows(schema, rows(batches)), schema)


def convert_and_read(archives: DataFrame, folder: str, number_header: str) -> DataFrame:
    """The records of ``archives`` as they stand in the WARC archives written to ``folder``."""
    convert(archives, folder, number_header)
    return read_records(read_archives(archives.sparkSession, folder))
