"""Web archives as a table of record chunks.

``write_archive`` writes pages as WARC response records. Of pages with equal payloads,
from ``min_shared`` bytes on, the one with the largest id is the response; the others
are revisit records that refer to it and carry no payload.

``read_chunks`` streams archives back as rows of (record, chunk number): no record is
ever held whole, however long. Each chunk carries the payload's size and SHA-1 up to
and with that chunk, so a record's last chunk has its full digest.

Archives by others can be read too: every record has its own type, and the payload of a
record that isn't an HTTP message is its whole block.

A null payload is an empty one. Pages that share an id get a record each.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, stored

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
EOL = "\r\n"
CHUNK_SCHEMA = (
    "record_id string, record_type string, uri string, refers_to string, chunk_no long, "
    "data binary, payload_bytes long, payload_digest string, last boolean"
)


def _header_value(text):
    """Line ends would end the header."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archive(pages: DataFrame, path: str | None = None, min_shared: int = 1000) -> str:
    """Write pages (page_id, url, html) as compressed WARC files under ``path``; return it.

    A record's id is its page id. Spark's text writer ends every row with the blank lines
    that end a WARC record, so files are committed like any other output of a job.
    """
    path = path or run_dir(pages.sparkSession, "archive")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("string").alias("id"), "page_id", "url", html.alias("html"),
        F.octet_length(html).alias("bytes"), F.sha1(html.cast("binary")).alias("digest"),
    )
    shared = (
        rows.where(F.col("bytes") >= min_shared).groupBy("digest").agg(
            F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")
        ).where(F.col("n") > 1).select(F.col("digest").alias("_digest"), "original")
    )
    shared = stored(shared, "shared-payloads")
    rows = rows.join(shared, F.col("digest") == F.col("_digest"), "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=UTF-8{EOL}Content-Length: "), "bytes", F.lit(EOL + EOL)
    )
    record = F.concat(
        F.lit(f"WARC/1.0{EOL}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{EOL}WARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")),
        F.lit(f">{EOL}WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{EOL}WARC-Target-URI: "), _header_value(F.coalesce("url", F.lit(""))),
        F.lit(f"{EOL}WARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit(f"{EOL}WARC-Refers-To: <urn:page:"), "original", F.lit(">"))).otherwise(""),
        F.lit(f"{EOL}Content-Type: application/http; msgtype=response{EOL}Content-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes")),
        F.lit(EOL + EOL), http, F.when(revisit, "").otherwise(F.col("html")),
    )
    rows.select(record.alias("value")).write.option("lineSep", 2 * EOL).option("compression", "gzip").text(path)
    return path


class _Reader:
    """Reads lines and blocks from a compressed stream."""

    def __init__(self, stream):
        self.stream, self.held, self.taken = stream, b"", 0

    def line(self) -> bytes | None:
        while b"\n" not in self.held:
            more = self.stream.read(1 << 16)
            if not more:
                line, self.held = self.held, b""
                return line or None
            self.held += more
        line, _, self.held = self.held.partition(b"\n")
        self.taken += len(line) + 1
        return line.rstrip(b"\r")

    def block(self, size: int) -> Iterator[bytes]:
        while size:
            data, self.held = self.held[: min(size, CHUNK_BYTES)], self.held[min(size, CHUNK_BYTES) :]
            if len(data) < min(size, CHUNK_BYTES):
                data += self.stream.read(min(size, CHUNK_BYTES) - len(data))
            if not data:
                raise ValueError("archive ends inside a record")
            size -= len(data)
            self.taken += len(data)
            yield data

    def headers(self, size: int = 1 << 62) -> dict[str, str]:
        """Header lines up to a blank one, or to the end of a block of ``size`` bytes."""
        out, end = {}, self.taken + size
        while self.taken < end and (line := self.line()):
            name, _, value = line.decode(errors="replace").partition(":")
            out[name.strip().lower()] = value.strip()
        return out


def _hex_digest(named: str) -> str:
    """A payload digest as hex text; archives have it in base 32 or in hex."""
    digest = named.rpartition(":")[2]
    return base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()


def _record_chunks(reader: _Reader) -> Iterator[dict]:
    while (line := reader.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        head = reader.headers()
        length, begin, http = int(head["content-length"]), reader.taken, {}
        if length and head.get("content-type", "").startswith("application/http"):
            reader.line()  # status or request
            http = reader.headers(length - (reader.taken - begin))
        rest = max(0, length - (reader.taken - begin))
        base = {
            "record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"], "uri": head.get("warc-target-uri"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
        }
        digest, done = hashlib.sha1(), 0
        if head["warc-type"] == "revisit":  # what it says of the payload stored elsewhere
            for _ in reader.block(rest):
                pass
            size, known = http.get("content-length"), head.get("warc-payload-digest")
            yield {**base, "chunk_no": 0, "data": b"", "payload_bytes": int(size) if size else None,
                   "payload_digest": _hex_digest(known) if known else None, "last": True}
            continue
        for i, data in enumerate(reader.block(rest) if rest else [b""]):
            digest.update(data)
            done += len(data)
            yield {**base, "chunk_no": i, "data": data, "payload_bytes": done, "payload_digest": digest.hexdigest(), "last": done == rest}


def _read_files(batches):
    for batch in batches:
        for path in batch["path"].to_pylist():
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_stream(name, compression="gzip") as stream:
                rows, held = [], 0
                for row in _record_chunks(_Reader(stream)):
                    rows.append(row)
                    held += len(row["data"]) + 500
                    if held > BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)


_ARROW = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
    ("chunk_no", pa.int64()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_()),
])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _ARROW)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, a chunk per row (see ``CHUNK_SCHEMA``).

    Revisit records have one empty chunk, with the size and digest of the payload that
    they refer to.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(_read_files, CHUNK_SCHEMA)
