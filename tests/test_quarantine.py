"""Messages won back from the quarantine, and topics whose schema changes."""

import json
import struct

from pyspark.sql import functions as F

from meterline.functions import avro
from meterline.operators import ingest
from meterline.plans.context import Inputs
from meterline.streaming import quarantine


def schema(*fields):
    return json.dumps({"type": "record", "name": "r", "fields": [{"name": n, "type": t} for n, t in fields]})


def test_value_becomes_double_and_one_schema_is_unreadable(spark):
    """Old and new messages of a topic decode; a schema that can't be read costs only its own."""
    text = "2026-02-01 00:15:00"
    head = b"\x02a" + bytes([2 * len(text)]) + text.encode()
    versions = spark.createDataFrame(
        [
            ("T-value", 1, 1, schema(("name", "string"), ("timestamp", "string"), ("value", "float"))),
            ("T-value", 2, 2, schema(("name", "string"), ("timestamp", "string"), ("value", "double"))),
            ("T-value", 3, 3, schema(("name", "string"), ("timestamp", "string"), ("value", "int"), ("extra", "long"))),
            ("T-value", 4, 4, schema(("name", "string"), ("timestamp", "string"), ("value", "string"))),
            ("U-value", 5, 1, schema(("name", {"type": "map", "values": "int"}))),
            ("U-value", 6, 1, "not a schema"),
        ],
        ingest.VERSIONS_SCHEMA,
    )
    bodies = [(1, struct.pack("<f", 1.5)), (2, struct.pack("<d", 2.25)), (3, b"\x06\x08"), (4, b"\x021"), (5, b"\0"), (1, struct.pack("<d", 1))]
    rows = [(None, b"\0" + i.to_bytes(4, "big") + head + body, "T", 0, k, None, 0) for k, (i, body) in enumerate(bodies)]
    messages = spark.createDataFrame(rows, Inputs(spark, "").spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int").schema)
    got = ingest.validate_frames(messages, ingest.load_registry(versions)).orderBy("offset").collect()
    assert [(r.reason, r.reading) for r in got] == [
        ("ok", 1.5), ("ok", 2.25), ("ok", 3.0), ("unknown_schema", None), ("unknown_schema", None), ("bad_payload", None),
    ]


def test_aliases_defaults_and_order(spark):
    reader = (
        avro.ReaderField("sensor", "string", aliases=("name",)), avro.ReaderField("count", "long", default=7),
        avro.ReaderField("unit", "string", default="unknown"),
    )
    layouts = [avro.parse_record_schema(schema(("name", "string"))), avro.parse_record_schema(schema(("count", "int"), ("unit", ["null", "string"]), ("sensor", "string")))]
    rows = spark.createDataFrame([(b"\x02a", 0), (b"\x04\0\x02b", 1), (b"\x04\x02\x02C\x02b", 1), (b"\x04", 1), (b"\x02a", None)], "value binary, layout int")
    got = rows.select(avro.decode(F.col("value"), F.col("layout"), layouts, 1, reader=reader).alias("d")).select("d.*").collect()
    assert [tuple(r) for r in got] == [("a", 7, "unknown", True), ("b", 2, None, True), ("b", 2, "C", True), (None, None, None, False), (None, None, None, False)]
