"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a seek table in a
skippable frame ends each file, so a reader finds any frame without the rest.
An index maps each record to its frame and its offset inside the frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.llm.storage import file_system, new_folder, staged

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SALTS = 32

INDEX_SCHEMA = "page_id long, archive string, frame int, frame_start long, offset int, length int"
RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "archive string, url string, payload binary"
)


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer for frames given as (compressed, decompressed) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(source) -> list[tuple[int, int, int]]:
    """(start, compressed, decompressed) of each frame of an open bundle."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the file")
    source.seek(size - 9 - 8 * count)
    table, start, frames = source.read(8 * count), 0, []
    for packed, unpacked in struct.iter_unpack("<II", table):
        frames.append((start, packed, unpacked))
        start += packed
    return frames


def record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC/1.1 record; a revisit carries the digest and length but no payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else _quoted(c) for c in url))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _quoted(c: str) -> str:
    return "".join(f"%{b:02X}" for b in c.encode())


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(headers, payload length, payload) of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        stop = end + 4 + int(headers["Content-Length"])
        body = data.index(b"\r\n\r\n", end + 4)
        http = data[end + 4 : body].decode()
        yield headers, int(http.rsplit("Content-Length: ", 1)[1]), data[body + 4 : stop]
        at = stop + 4


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_record(archive: str, frame_start: int, offset: int, length: int) -> bytes:
    """One record by its index entry, decompressing only its frame."""
    import zstandard

    fs, path = file_system(archive)
    with fs.open_input_file(path) as source:
        start, packed, _ = next(f for f in read_seek_table(source) if f[0] == frame_start)
        source.seek(start)
        return zstandard.ZstdDecompressor().decompress(source.read(packed))[offset : offset + length]


def write_archives(pages: DataFrame, folder: str | None = None, *, revisit_from: int = 1000,
                   frame_bytes: int = 1 << 20, level: int = 3, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    The payload is the html in UTF-8, empty where it is null.  Of rows with equal
    payloads of at least ``revisit_from`` bytes, the one with the largest page_id keeps
    the payload and the others refer to it; rows that also share that page_id all keep it.
    Null page ids come back as null; a null url gives no target.  An empty table gives an empty index.

    A payload that many pages share is joined by digest and one of ``SALTS`` salts, so its
    pages spread over tasks.  A task writes one file under a fresh name and streams it
    frame by frame; only files named in the index (itself written once) count, so a
    retried task leaves at most an unused file."""
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    facts = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = (
        facts.where(F.octet_length("payload") >= revisit_from).groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    rows = (
        facts.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
        .join(shared, ["digest", "salt"], "left")
        .select("page_id", "url", "payload", "digest", F.expr("if(keeper <> page_id, keeper, null)").alias("refers_to"))
    )

    def write(batches):
        import pyarrow as pa
        import zstandard

        out, archive, packer = None, f"{folder}/{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=level)
        frames, held, size, places, start = [], [], 0, [], 0

        def flush():
            nonlocal held, size, places, start
            packed = packer.compress(b"".join(held))
            out.write(packed)
            index = pa.RecordBatch.from_pylist(
                [{"page_id": p, "archive": archive, "frame": len(frames), "frame_start": start, "offset": o, "length": n}
                 for p, o, n in places],
                schema=pa.schema([("page_id", pa.int64()), ("archive", pa.string()), ("frame", pa.int32()),
                                  ("frame_start", pa.int64()), ("offset", pa.int32()), ("length", pa.int32())]),
            )
            frames.append((len(packed), size))
            held, size, places, start = [], 0, [], start + len(packed)
            return index

        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(batch.num_columns))):
                data = record(*(x.as_py() for x in row), date)
                if out is None:
                    fs, path = file_system(archive)
                    fs.create_dir(path.rpartition("/")[0], recursive=True)
                    out = fs.open_output_stream(path, compression=None)
                places.append((row[0].as_py(), size, len(data)))
                held.append(data)
                size += len(data)
                if size >= frame_bytes:
                    yield flush()
        if held:
            yield flush()
        if out is not None:
            out.write(seek_table(frames))
            out.close()

    return staged(rows.mapInArrow(write, INDEX_SCHEMA), "archive-index")


def read_archives(spark: SparkSession, index: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in ``index``, one file per task, frame by frame.

    ``payload`` is null where a revisit has none, or everywhere if ``payloads`` is false.
    The digest of a stored payload is computed anew and must equal the one its record names."""
    archives = index.groupBy("archive").count()
    many = max(1, archives.count())

    def read(batches):
        import pyarrow as pa
        import zstandard

        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()),
                            ("url", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                fs, path = file_system(archive)
                with fs.open_input_file(path) as source:
                    for start, packed, _ in read_seek_table(source):
                        source.seek(start)
                        rows = []
                        for head, size, payload in parse_records(
                            zstandard.ZstdDecompressor().decompress(source.read(packed))
                        ):
                            digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                            whole = head["WARC-Type"] == "response"
                            if whole and hashlib.sha1(payload).hexdigest() != digest:
                                raise ValueError(f"payload of {head['WARC-Record-ID']} in {archive} is damaged")
                            rows.append({
                                "page_id": _page_of(head["WARC-Record-ID"]), "payload_bytes": size,
                                "payload_digest": digest, "record_type": head["WARC-Type"],
                                "refers_to": _page_of(head.get("WARC-Refers-To")), "archive": archive,
                                "url": head.get("WARC-Target-URI"), "payload": payload if whole and payloads else None,
                            })
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.select("archive").repartition(many).mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the ``pages`` table, read the archives back and report each record."""
    index = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return read_archives(spark, index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive"
    )
