"""Conversations and web archives: exact round trips. All turns and pages are made up."""

import base64
import gzip
import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.llm import chat_format, warc_chunks

HARD = ["</turn>", "<more>", "### user\n", "\\", "\\\\", "<\\/turn>", "<\\more>", "#\\## ", "<\\lf>", "##### #", "\\</turn>\\", "<", "/turn>", "\n", ""]


def test_conversations_round_trip(spark):
    turns = [(1, i, "user" if i % 3 else "assistant", t) for i, t in enumerate(HARD)]
    turns += [(2, i, r, t + u) for i, (r, t, u) in enumerate((r, t, u) for r in ("user", "assistant") for t in HARD for u in HARD)]
    turns += [(3, 1, "we\nird: ### ", "a"), (3, 1, "we\nird: ### ", "a"), (3, None, None, None), (4, 0, "assistant", None), (None, 0, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    out = chat_format.format_conversations(df)
    got = {
        r.conv_id: r for r in out.select(
            "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss")
        ).collect()
    }
    want = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        want[conv].append((role or "", text or ""))
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == want
    assert all(r.loss == "".join(t for role, t in want[k] if role == "assistant") for k, r in got.items())
    assert got[2].formatted.count("### ") == 2  # one header for each run of a role
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_archive_round_trip(spark, monkeypatch):
    long_page = "<p>é</p>" * 300_000
    pages = [
        (1, "http://a/\r\nX-Bad: 1", long_page), (2, None, long_page), (3, "u", "x" * 999), (4, "u", "x" * 999),
        (5, "u", None), (6, "u", ""), (7, "u", "WARC/1.0\r\n\r\n\r\n" * 90), (8, "u", "WARC/1.0\r\n\r\n\r\n" * 90), (None, "u", "y" * 2000),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc_chunks.read_chunks(spark, warc_chunks.write_archive(df)).collect()
    by = defaultdict(list)
    for c in chunks:
        by[c.record_id].append(c)
    assert len(by) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        record = sorted(by[f"urn:page:{'' if page_id is None else page_id}"], key=lambda c: c.chunk_no)
        revisit = {1: 2, 7: 8}.get(page_id)
        assert record[-1].last and record[-1].payload_digest == hashlib.sha1(data).hexdigest()
        assert record[-1].payload_bytes == len(data)
        assert record[-1].record_type == ("revisit" if revisit else "response")
        assert record[-1].refers_to == (f"urn:page:{revisit}" if revisit else None)
        assert b"".join(c.data for c in record) == (b"" if revisit else data)
        assert max(len(c.data) for c in record) <= warc_chunks.CHUNK_BYTES
    assert len(by["urn:page:2"]) == 3
    assert warc_chunks.read_chunks(spark, warc_chunks.write_archive(df.limit(0))).count() == 0


def test_archives_by_others(spark, tmp_path):
    """Made-up records as crawlers write them: a first record about the archive, requests,
    responses without a length of their own, base 32 digests, other records."""
    page = b"<html>\xc3\xa9</html>"

    def record(kind, block, *headers, content="application/http; msgtype=response"):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", f"Content-Type: {content}", f"Content-Length: {len(block)}", *headers]
        return b"WARC/1.0\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    shared = base64.b32encode(hashlib.sha1(page).digest()).decode()
    records = [
        record("warcinfo", b"software: x\r\nformat: WARC\r\n", content="application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", content="application/http; msgtype=request"),
        record("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page, "WARC-Target-URI: http://a/"),
        record("revisit", b"HTTP/1.1 200 OK\r\nContent-Length: 15\r\n\r\n", f"WARC-Payload-Digest: sha1:{shared}", "WARC-Refers-To: <urn:uuid:response>"),
        record("metadata", b"", content="text/plain"), record("resource", b"no line end", content="text/plain"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    got = {r.record_type: (bytes(r.data), r.payload_bytes, r.payload_digest, r.refers_to) for r in warc_chunks.read_chunks(spark, str(tmp_path)).collect()}

    def whole(data):
        return (data, len(data), hashlib.sha1(data).hexdigest(), None)

    assert got == {
        "warcinfo": whole(b"software: x\r\nformat: WARC\r\n"), "request": whole(b""), "response": whole(page), "metadata": whole(b""),
        "revisit": (b"", 15, hashlib.sha1(page).hexdigest(), "urn:uuid:response"), "resource": whole(b"no line end"),
    }


@pytest.mark.parametrize("text", HARD)
def test_no_control_string_survives_escaping(spark, text):
    safe = spark.range(1).select(chat_format.escape(F.lit(text + text))).first()[0]
    assert not any(control in safe for control in chat_format.ESCAPES)
