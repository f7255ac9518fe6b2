"""From raw messages to typed readings.

A message is a frame: byte ``00``, a 4-byte big-endian schema id, then one Avro
datum written with the schema registered under that id for the topic's subject
(``<topic>-value``). Every message either becomes a reading or is rejected with
the first reason that applies:

``short_frame``     value null or under 6 bytes
``bad_magic``       first byte not ``00``
``unknown_schema``  id not registered for the topic's subject, or with a schema that can't
                    be read as a reading
``bad_payload``     bytes 6+ are not exactly one datum of that schema (or a string is not UTF-8)
``bad_timestamp``   the timestamp text is not a real time in the form yyyy-MM-dd HH:mm:ss
``ok``              a reading

A message source may deliver the same record twice (equal in every column);
each distinct (topic, partition, offset) counts once. Producer retries have
their own offsets and count as separate readings.

Plan shape: a projection (header, registry join, one vectorised decode), then one sort
that removes the copies.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import avro
from ..functions.timefmt import parse_event_time

REASONS = ("short_frame", "bad_magic", "unknown_schema", "bad_payload", "bad_timestamp", "ok")

# What every topic's records are read as, whatever number type their schema has for the
# value; a field that a schema lacks is null.
READING = (
    avro.ReaderField("name", "string"), avro.ReaderField("timestamp", "string"),
    avro.ReaderField("value", "double"), avro.ReaderField("unit", "string"),
)
READING_TYPES = {"name": "string", "timestamp": "string", "value": "float", "unit": "string"}
VERSIONS_SCHEMA = "subject string, schema_id long, version int, schema_json string"


@dataclass(frozen=True)
class Registry:
    """Registered record schemas that can be read as ``reader``: which layout decodes
    (subject, schema id)."""

    layouts: tuple[tuple[avro.AvroField, ...], ...]
    entries: dict[tuple[str, int], int]  # (subject, schema_id) -> index into layouts
    versions: tuple[tuple[str, int, int, str], ...] = ()  # the rows it was made from
    reader: tuple[avro.ReaderField, ...] = READING

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per entry: _subject, _id, layout. It grows with the schemas, not the messages."""
        rows = [(subject, schema_id, i) for (subject, schema_id), i in self.entries.items()]
        return spark.createDataFrame(rows, "_subject string, _id long, layout int")

    def with_layout(self, df: DataFrame) -> DataFrame:
        """Add ``layout``: the index of the layout registered for a row's topic and schema_id,
        null when there is none.

        The entries go to every task, as the layouts do. Joined by key, all messages of a topic
        would meet in the few tasks that its schemas' entries are dealt to.
        """
        found = (F.concat("topic", F.lit("-value")) == F.col("_subject")) & (F.col("schema_id") == F.col("_id"))
        return df.join(F.broadcast(self.table(df.sparkSession)), found, "left").drop("_subject", "_id")

    def decode(self, value: Column, layout: Column) -> Column:
        """The datum of each framed message: the reader's fields and ``ok``."""
        return avro.decode(value, layout, self.layouts, 6, reader=self.reader)


def load_registry(schema_versions: DataFrame, reader: tuple[avro.ReaderField, ...] = READING) -> Registry:
    """Read the schema registry table (subject, schema_id, version, schema_json).

    The registry holds a row for each change of a schema, whatever the number of messages.
    When a (subject, id) pair has several versions, the highest one wins. A schema that
    can't be parsed, or not be read as ``reader``, is left out: only its messages are lost.
    """
    rows = schema_versions.select("subject", "schema_id", "version", "schema_json").distinct().collect()
    versions = tuple(sorted((r["subject"], int(r["schema_id"]), int(r["version"]), r["schema_json"] or "") for r in rows))
    layouts: list[tuple[avro.AvroField, ...]] = []
    entries: dict[tuple[str, int], int] = {}
    for (subject, schema_id), text in {(s, i): text for s, i, _, text in versions}.items():
        try:
            layout = avro.parse_record_schema(text)
            avro.resolve(layout, reader)
        except ValueError as unusable:
            logging.getLogger(__name__).warning("schema %s of %s is left out: %s", schema_id, subject, unusable)
            continue
        if layout not in layouts:
            layouts.append(layout)
        entries[subject, schema_id] = layouts.index(layout)
    return Registry(tuple(layouts), entries, versions, reader)


def select_topics(messages: DataFrame, topics) -> DataFrame:
    """Messages of the given topics only (pushed down to the scan)."""
    return messages if topics is None else messages.where(F.col("topic").isin(list(topics)))


def frame_header(messages: DataFrame) -> DataFrame:
    """Add frame parts: ``frame_len``, ``magic_ok``, ``schema_id`` (unsigned, bytes 2-5)."""
    v = F.col("value")
    n = F.octet_length(v)
    return messages.withColumns(
        {
            "frame_len": n,
            "magic_ok": F.substring(v, 1, 1) == F.lit(bytes([0])),
            "schema_id": F.when(n >= 5, avro.uint_be(F.hex(F.substring(v, 1, 5)), 2, 4)),
        }
    )


def classify(messages: DataFrame, registry: Registry) -> DataFrame:
    """Add to every message its frame parts, ``datum`` (the registry's reader fields), ``ts``
    (the datum's timestamp text as an instant) and ``reason``.

    The datum's fields are null unless the frame and payload decode, and ``ts`` is null unless
    the reason is ok.
    """
    df = registry.with_layout(frame_header(messages))
    framed = (F.col("frame_len") >= 6) & F.col("magic_ok")
    df = df.withColumn("datum", registry.decode(F.col("value"), F.when(framed, F.col("layout"))))
    df = df.withColumn("ts", parse_event_time(F.col("datum.timestamp")))
    reason = (
        F.when(F.col("value").isNull() | (F.col("frame_len") < 6), "short_frame")
        .when(~F.col("magic_ok"), "bad_magic")
        .when(F.col("layout").isNull(), "unknown_schema")
        .when(~F.col("datum.ok"), "bad_payload")
        .when(F.col("ts").isNull(), "bad_timestamp")
        .otherwise("ok")
    )
    return df.withColumn("reason", reason)


def decode_frames(messages: DataFrame, registry: Registry) -> DataFrame:
    """The per-message part of ``validate_frames``, before copies are removed: adds reason,
    name, timestamp, reading, unit and ts to every message."""
    return classify(messages, registry).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrived_at"),
        "key",
        "value",
        "schema_id",
        "reason",
        *[F.col(f"datum.{k}").cast(t).alias(k if k != "value" else "reading") for k, t in READING_TYPES.items()],
        "ts",
    )


def without_copies(records: DataFrame) -> DataFrame:
    """The distinct rows of ``records``, which have topic, partition and offset.

    Nearly every record is a row of its own, so a task that gathers them in a hash table to
    find the copies holds all it has read. Here copies meet by position first and are found
    by a sort, which takes less memory and can spill.
    """
    position = ["offset", "partition", "topic"]
    equal = Window.partitionBy(*position, *[c for c in records.columns if c not in position]).orderBy("offset")
    numbered = records.repartition(*position).withColumn("_copy", F.row_number().over(equal))
    return numbered.where("_copy = 1").drop("_copy")


def split_records(messages: DataFrame, registry: Registry) -> tuple[DataFrame, DataFrame]:
    """Distinct messages read as the registry's ``reader``, whatever its fields (a timestamp
    text among them), and those that can't be.

    The first has topic, partition, offset, schema_id, ts and the reader's fields; the second
    topic, partition, offset, reason, key, value. Both read ``messages``.
    """
    df = classify(messages, registry)
    good = df.where("reason = 'ok'").select("topic", "partition", "offset", "schema_id", "ts", *[F.col("datum")[f.name].alias(f.name) for f in registry.reader])
    bad = df.where("reason != 'ok'").select("topic", "partition", "offset", "reason", "key", "value")
    return without_copies(good), without_copies(bad)


def validate_frames(
    messages: DataFrame, registry: Registry, columns: list[str] | None = None, *, topics=None
) -> DataFrame:
    """Classify and decode every distinct message.

    Output columns (choose with ``columns``; copies are removed over exactly
    these, so keep ``topic``, ``partition`` and ``offset``): topic, partition,
    offset, arrived_at, key, value (raw frame), schema_id, reason, name,
    timestamp (text), reading (float), unit, ts (UTC instant).

    ``topics`` limits the topics; the filter reaches the scan.
    """
    df = decode_frames(select_topics(messages, topics), registry)
    return without_copies(df if columns is None else df.select(*columns))


def readings(
    messages: DataFrame, registry: Registry, topics=None, extra: list[str] | None = None
) -> DataFrame:
    """Typed readings: one row per distinct message whose frame is ok.

    Columns: topic, partition, offset, name, ts, value (float, NaN kept),
    arrived_at, plus ``extra`` columns from ``validate_frames``.
    """
    cols = ["topic", "partition", "offset", "arrived_at", "name", "reading", "ts"] + list(extra or [])
    v = validate_frames(messages, registry, cols, topics=topics)
    return v.where(F.col("ts").isNotNull()).withColumnRenamed("reading", "value")


def decoded_records(
    messages: DataFrame, registry: Registry, topics=None
) -> DataFrame:
    """Distinct messages whose frame and payload decode (reason ok or bad_timestamp).

    Columns: topic, partition, offset, arrived_at, schema_id, name, timestamp
    (text as sent), value (float), unit.
    """
    cols = ["topic", "partition", "offset", "arrived_at", "schema_id", "reason", "name", "timestamp", "reading", "unit"]
    v = validate_frames(messages, registry, cols, topics=topics)
    return (
        v.where(F.col("reason").isin("ok", "bad_timestamp"))
        .drop("reason")
        .withColumnRenamed("reading", "value")
    )


def rejects(messages: DataFrame, registry: Registry, topics=None) -> DataFrame:
    """Distinct messages that cannot become readings, with reason and raw bytes."""
    cols = ["topic", "partition", "offset", "reason", "key", "value", "arrived_at"]
    v = validate_frames(messages, registry, cols, topics=topics)
    return v.where(F.col("reason") != "ok")


def message_envelopes(messages: DataFrame) -> DataFrame:
    """Split each distinct message into key text, frame schema id and payload.

    key_text: key as UTF-8 with invalid sequences replaced by U+FFFD.
    schema_id: unsigned bytes 2-5, null when the value has under 5 bytes.
    payload: bytes 6 onward, null when the value has under 6 bytes.
    """
    v = F.col("value")
    n = F.octet_length(v)
    return without_copies(
        messages.select(
            "topic",
            "partition",
            "offset",
            F.when(F.col("key").isNotNull(), F.make_valid_utf8(F.col("key").cast("string"))).alias("key_text"),
            F.when(n >= 5, avro.uint_be(F.hex(F.substring(v, 1, 5)), 2, 4)).alias("schema_id"),
            F.when(n >= 6, F.expr("substring(value, 6)")).alias("payload"),
        )
    )


def decode_fixed_schema(messages: DataFrame, layout: tuple[avro.AvroField, ...], mode: str = "failfast") -> DataFrame:
    """Decode every distinct message's bytes 6+ with one fixed schema, ignoring the header.

    Trailing bytes are ignored and strings are not checked for UTF-8. In
    ``permissive`` mode unreadable payloads (null, under 6 bytes, too short for
    a complete record) give null fields; in ``failfast`` mode they stop the job.
    """
    if mode not in ("failfast", "permissive"):
        raise ValueError("mode must be 'failfast' or 'permissive'")
    df = messages.select("topic", "partition", "offset", "value")
    df = avro.decode_record(df, layout, "value", 6, "_d_", exact_end=False, check_utf8=False)
    ok = F.col("_d_ok") & (F.octet_length("value") >= 6)
    if mode == "failfast":
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unreadable payload at "), F.col("topic"), F.lit("/"),
                                   F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string")))
        )
    return without_copies(
        df.select("topic", "partition", "offset", *[F.when(ok, F.col(f"_d_{f.name}")).alias(f.name) for f in layout])
    )
