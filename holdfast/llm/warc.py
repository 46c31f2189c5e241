"""Web archives in WARC files with a shared compression dictionary.

Each archive starts with a skippable Zstandard frame that holds a dictionary
built from the archive's own records; every record is a frame of its own, so
that one record can be read without the others.  A payload is stored once:
later pages with the same payload become revisit records.
"""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.store import run_folder, saved

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def _file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    uri = re.sub(r"^file:/+", "/", uri)
    return pafs.FileSystem.from_uri(re.sub(r"^s3a?n?://", "s3://", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(id: int | None, row: int, url: str | None, payload: bytes, refers_to: tuple[int, int] | None, date: str) -> bytes:
    """One WARC record; refers_to names the response that a revisit repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if id is None else id}:{row}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_CONTROL.sub(lambda c: f'%{ord(c[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to[0]}:{refers_to[1]}>"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress_archive(records: list[bytes]) -> Iterator[bytes]:
    """The archive's frames: the dictionary, if the records suffice to build one,
    and each record."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = [r[: SAMPLE_BYTES // 8] for r in records[::step]]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few or too small records
        compressor = zstandard.ZstdCompressor(level=LEVEL)
    else:
        frame = zstandard.ZstdCompressor(level=LEVEL).compress(dictionary.as_bytes())
        yield struct.pack("<II", DICTIONARY_FRAME, len(frame)) + frame
        dictionary.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL)
    for record in records:
        yield compressor.compress(record)


def read_records(stream) -> Iterator[bytes]:
    """The decompressed records of an archive, one at a time."""
    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        frame = stream.read(struct.unpack("<I", head[4:])[0])
        dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(frame))
        head = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    rest = head or stream.read(1 << 14)
    while rest:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(1 << 14)
        rest = rest or stream.read(1 << 14)
        yield b"".join(parts)


def write_archives(
    pages: DataFrame, id: str = "page_id", url: str = "url", content: str = "html", least_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Writes one record for each page into archives of about archive_bytes of
    records in a new shared folder; returns their paths and record counts.

    Of pages with equal payloads of at least least_revisit_bytes, the one with
    the smallest id is a response and the others revisit it.  Null content is an
    empty payload; a null id comes last.  Of repeated rows one is the response.
    `date` is the capture time that the records state.  A page is one record,
    so it must fit in a task's memory.  Only archives of successful tasks are
    listed, so a retried task leaves at most an unlisted file.
    """
    folder = run_folder(pages.sparkSession, "warc")
    rows = pages.select(
        F.col(id).cast("long").alias("id"), F.col(url).alias("url"),
        F.coalesce(F.encode(F.col(content), "UTF-8"), F.lit(b"")).alias("payload"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", F.sha1("payload"))
    own = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    first = rows.groupBy("digest").agg(F.min(own).alias("first"))
    linked = rows.join(first, "digest")
    revisit = (F.length("payload") >= least_revisit_bytes) & (F.col("row") != F.col("first.row"))
    linked = linked.select("id", "row", "url", "payload", F.when(revisit, F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(records: list[bytes]) -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            system, place = _file_system(path)
            system.create_dir(place.rpartition("/")[0])
            with system.open_output_stream(place) as out:
                for frame in compress_archive(records):
                    out.write(frame)
            return pa.RecordBatch.from_pydict({"path": [path], "records": [len(records)]})

        records, size = [], 0
        for batch in batches:
            for row in zip(*[batch.column(c) for c in ("id", "row", "url", "payload", "first")]):
                id, number, url, payload, first = (x.as_py() for x in row)
                refers_to = ("" if first["id"] is None else first["id"], first["row"]) if first else None
                records.append(_record(id, number, url, payload, refers_to, date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield flush(records)
                    records, size = [], 0
        if records:
            yield flush(records)

    return saved(linked.mapInArrow(write, "path string, records long"), "warc-list")


def _parsed(record: bytes, payloads: bool) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    payload = payload[:size] if response else None
    if response and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")

    def page(name: str) -> int | None:
        number = fields.get(name, ":::").split(":")[2]
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_bytes": size, "payload_digest": digest, "refers_to": page("WARC-Refers-To"),
    } | ({"payload": payload} if payloads else {})


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives listed in `path`: page_id, url,
    record_type, payload_bytes, payload_digest, refers_to and, unless payloads
    is off, the payload (null for revisits).  Every payload is checked against
    its digest."""
    kinds = [
        ("page_id", "long", pa.int64()), ("url", "string", pa.string()), ("record_type", "string", pa.string()),
        ("payload_bytes", "long", pa.int64()), ("payload_digest", "string", pa.string()), ("refers_to", "long", pa.int64()),
    ] + [("payload", "binary", pa.binary())] * payloads
    arrow = pa.schema([(n, a) for n, _, a in kinds])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = _file_system(path)
                rows = []
                with system.open_input_stream(place) as stream:
                    for record in read_records(stream):
                        rows.append(_parsed(record, payloads))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    spread = max(1, min(archives.count(), 4 * archives.sparkSession.sparkContext.defaultParallelism))
    return archives.select("path").repartition(spread).mapInArrow(read, ", ".join(f"{n} {t}" for n, t, _ in kinds))
