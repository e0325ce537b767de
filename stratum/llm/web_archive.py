"""Web archives (WARC): write pages as records, read them back in parallel.

Every record is a gzip member of its own, so an archive can be read from the
middle.  Archives are cut into byte ranges; the task of a range looks for the
gzip magic, takes a place for a member only if it decodes and starts with a WARC
version line, and then reads member after member.  A record belongs to the
range it starts in, however far it reaches.

A page whose payload was stored before is written as a ``revisit``: headers
only, with the digest and a pointer to the record that has the payload.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.files import new_file, open_store, shared_path
from stratum.session import materialize, read_table

ship_with_tasks(__name__)

_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
#: Bytes fetched at a time.
_STEP = 1 << 20
_URN = "urn:page:"


def _record(page: dict) -> bytes:
    """One gzip member with a ``response`` or ``revisit`` record."""
    payload = page["payload"] or b""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "revisit" if page["revisit"] else "response",
        "WARC-Record-ID": f"<{_URN}{'' if page['id'] is None else page['id']}>",
        "WARC-Target-URI": "".join((page["url"] or "").split()) or None,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(len(payload)),
    }
    body = payload
    if page["revisit"]:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": f"<{_URN}{page['refers_to']}>"}
        body = b""
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(body))}).items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def _write_archive(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = None
        size = 0
        for batch in batches:
            for at in range(0, len(batch), 100):
                for page in batch.slice(at, 100).to_pylist():
                    if out is None:
                        path = new_file(folder, ".warc.gz")
                        store, place = open_store(path)
                        out = store.open_output_stream(place, compression=None)
                    member = _record(page)
                    out.write(member)
                    size += len(member)
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [path], "size": pa.array([size], pa.int64())})

    return run


def write_archives(pages: DataFrame, key: str, url: str, payload: str, folder: str, least: int = 1000) -> DataFrame:
    """Write one record per row; return the ``path`` and ``size`` of every archive.

    Of rows with equal payloads of at least ``least`` bytes, the one with the
    largest key becomes the response and the others revisit it; shorter
    payloads are always stored.  A null payload is empty.  Rows with a null
    key are stored as responses and never referred to; so is each of several
    rows that share the largest key.
    """
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when((F.octet_length("payload") >= least) & F.col("id").isNotNull(), F.sha1("payload")))
    # Only payloads that occur more than once need a partner; the rest joins nothing.
    repeated = rows.where("digest is not null").groupBy("digest").agg(
        F.max("id").alias("last"), F.min("id").alias("first")).where("first < last").select("digest", "last")
    rows = rows.join(repeated, "digest", "left").select(
        "id", "url", "payload", F.coalesce(F.col("id") < F.col("last"), F.lit(False)).alias("revisit"), F.col("last").alias("refers_to"))
    return materialize(rows.mapInArrow(_write_archive(folder), "path string, size long"))


def _parse(record: bytes) -> dict:
    """Header fields and body of one decoded record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("ascii", "replace")] = value.strip().decode("utf-8", "replace")
    return {"headers": list(fields.items()), "payload": rest[:int(fields.get("content-length") or 0)]}


class _Window:
    """Bytes of a file from a moving position on."""

    def __init__(self, source: pa.NativeFile, at: int):
        self.source, self.start, self.data = source, at, b""
        source.seek(at)

    def more(self) -> bool:
        new = self.source.read(_STEP)
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.data = self.data[n:]
        self.start += n


def _member(window: _Window, whole: bool) -> tuple[bytes, int] | None:
    """The member at the window's start and its length; None if there is none.

    With ``whole`` false only the version line is decoded.
    """
    unpack, out, used = zlib.decompressobj(31), [], 0
    while True:
        chunk = window.data[used:used + _STEP]
        if not chunk:
            if not window.more():
                return None
            continue
        try:
            out.append(unpack.decompress(chunk) if whole else unpack.decompress(chunk, 64))
        except zlib.error:
            return None
        used += len(chunk)
        text = out[0] if len(out) == 1 else b"".join(out[:2])
        if len(text) >= len(_VERSION) and not text.startswith(_VERSION):
            return None
        if not whole and len(text) >= len(_VERSION):
            return text, 0
        if unpack.eof:
            return b"".join(out), used - len(unpack.unused_data)


def read_range(source: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, dict]]:
    """Offset and content of every record that starts in ``[start, end)``."""
    window, aligned = _Window(source, start), False
    while window.start < end:
        if len(window.data) < len(_MAGIC) and not window.more() and len(window.data) < len(_MAGIC):
            return
        if not window.data.startswith(_MAGIC):
            found = window.data.find(_MAGIC, 1)
            window.skip(found if found > 0 else max(1, len(window.data) - len(_MAGIC) + 1))
            aligned = False
            continue
        member = _member(window, True) if aligned or _member(window, False) else None
        if member is None:
            window.skip(1)
            aligned = False
            continue
        yield window.start, _parse(member[0])
        window.skip(member[1])
        aligned = True


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.map_(pa.string(), pa.string())
    for batch in batches:
        for part in batch.to_pylist():
            store, path = open_store(part["path"])
            with store.open_input_file(path) as source:
                found, held = [], 0
                for offset, record in read_range(source, part["start"], part["end"]):
                    found.append((part["path"], offset, record["headers"], record["payload"]))
                    held += len(record["payload"])
                    if held > 4 * _STEP or len(found) >= 1000:
                        yield _rows(found, kind)
                        found, held = [], 0
                if found:
                    yield _rows(found, kind)


def _rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    path, offset, headers, payload = zip(*found)
    return pa.record_batch({"path": pa.array(path), "offset": pa.array(offset, pa.int64()),
                            "headers": pa.array(headers, kind), "payload": pa.array(payload, pa.binary())})


def read_archives(archives: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """``path``, ``offset``, ``headers`` (names in lower case) and ``payload`` of every record.

    ``archives`` has the ``path`` and ``size`` of gzip-compressed WARC files.
    """
    steps = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))
    ranges = archives.where("size > 0").select("path", "size", F.explode(steps).alias("start")).select(
        "path", "start", F.least("size", F.col("start") + range_bytes).alias("end"))
    # A fixed number of tasks: by the size of this list, Spark would read all archives in one.
    tasks = ranges.count()
    return ranges.repartition(max(1, tasks), "path", "start").mapInArrow(
        _read_ranges, "path string, offset long, headers map<string,string>, payload binary")


def _sha1_hex(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [read or base64.b32decode(said).hex() for read, said in zip(batch.column("read").to_pylist(), batch.column("digest").to_pylist())]
        yield batch.set_column(2, "digest", pa.array(digests, pa.string())).select(["page_id", "payload_bytes", "digest", "record_type", "refers_to"])


def page_records(records: DataFrame) -> DataFrame:
    """Page, payload size and SHA-1, type and target of every record.

    Size and digest are those of the payload that was read; a revisit has none,
    so its headers tell them.
    """
    stored = F.col("headers")["warc-type"] == "response"
    return records.select(
        F.expr(f"try_cast(regexp_extract(headers['warc-record-id'], '{_URN}(-?[0-9]+)>', 1) as bigint)").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.expr("cast(headers['x-payload-length'] as bigint)")).alias("payload_bytes"),
        F.expr("substring(headers['warc-payload-digest'], 6)").alias("digest"),
        F.expr("headers['warc-type']").alias("record_type"),
        F.expr(f"try_cast(regexp_extract(headers['warc-refers-to'], '{_URN}(-?[0-9]+)>', 1) as bigint)").alias("refers_to"),
        F.when(stored, F.sha1("payload")).alias("read"),
    ).mapInArrow(_sha1_hex, "page_id long, payload_bytes long, digest string, record_type string, refers_to long").withColumnRenamed(
        "digest", "payload_digest")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what was read of each page."""
    archives = write_archives(read_table(spark, sf_dir, "pages"), "page_id", "url", "html", shared_path(spark, "archives"))
    return page_records(read_archives(archives))
