"""Avro binary encoding of flat records.

Spark's own ``from_avro``/``to_avro`` need the external Avro package, which is not always
deployed. Sensor records are flat: primitive fields and ``[null, T]`` unions. Decoding
reads a whole Arrow batch of messages at once, field by field, with one array operation
for all messages where a row-by-row decoder has a step. Encoding is built from Spark's own
functions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark type of each number type, and its binary form.
NUMBERS = {
    "int": (T.LongType(), "<i8"),
    "long": (T.LongType(), "<i8"),
    "float": (T.FloatType(), "<f4"),
    "double": (T.DoubleType(), "<f8"),
}
SUPPORTED_TYPES = ("null", "string", *NUMBERS)

MAX_VARINT_BYTES = 10
LENGTH_VARINT_BYTES = 5


@dataclass(frozen=True)
class AvroField:
    """One field of a flat record: primitive type, optionally in a union with null."""

    name: str
    type: str
    null_branch: int = -1  # branch index of "null" in a two-branch union; -1 when not a union

    @property
    def nullable(self) -> bool:
        return self.null_branch >= 0


def _type_name(t) -> str:
    if isinstance(t, dict):
        t = t.get("type")
    if not isinstance(t, str) or t not in SUPPORTED_TYPES:
        raise ValueError(f"unsupported Avro field type: {t!r}")
    return t


def parse_record_schema(text: str) -> tuple[AvroField, ...]:
    """Parse an Avro record schema (JSON text) into its field layout.

    Record names and namespaces are ignored: two schemas with the same field
    names and types decode the same bytes.
    """
    schema = json.loads(text)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    fields = []
    for f in schema.get("fields", []):
        if not isinstance(f, dict) or not {"name", "type"} <= f.keys():
            raise ValueError(f"not a record field: {f!r}")
        t = f["type"]
        if isinstance(t, list):
            branches = [_type_name(b) for b in t]
            if len(branches) != 2 or branches.count("null") != 1:
                raise ValueError("only unions of null and one other type are supported")
            null_branch = branches.index("null")
            fields.append(AvroField(f["name"], branches[1 - null_branch], null_branch))
        else:
            fields.append(AvroField(f["name"], _type_name(t)))
    return tuple(fields)


# ---------------------------------------------------------------------------
# schema resolution

# What a number type may be read as, besides itself.
WIDER = {"int": ("long", "float", "double"), "long": ("float", "double"), "float": ("double",)}


@dataclass(frozen=True)
class ReaderField:
    """A field as the reader wants it: a writer's field of that name or one of the ``aliases``,
    of that type or one that widens to it; ``default`` when the writer has none."""

    name: str
    type: str
    aliases: tuple[str, ...] = ()
    default: object = None


def resolve(layout: tuple[AvroField, ...], reader: tuple[ReaderField, ...]) -> tuple[str | None, ...]:
    """The reader field that each field of a writer's layout fills; None: it is skipped.

    Raises ValueError when a field's type can't be read as the reader's.
    """
    filled = []
    for field in layout:
        own = next((r for r in reader if r.name == field.name), None)
        target = own or next((r for r in reader if field.name in r.aliases), None)
        if target and field.type not in (target.type, "null") and target.type not in WIDER.get(field.type, ()):
            raise ValueError(f"field {field.name!r} is {field.type}, which can't be read as {target.type}")
        filled.append(target.name if target and field.type != "null" else None)
    return tuple(filled)


# ---------------------------------------------------------------------------
# decoding


def uint_be(hex_col: Column, pos: Column | int, n_bytes: int) -> Column:
    """Unsigned big-endian integer of ``n_bytes`` (at most 7) bytes of the binary whose hex
    text is ``hex_col``, starting at byte ``pos`` (1-based); null past the end."""
    pos = F.lit(pos) if isinstance(pos, int) else pos
    text = hex_col.substr(pos * 2 - 1, F.lit(2 * n_bytes))
    return F.when(F.length(text) == 2 * n_bytes, F.conv(text, 16, 10).cast("long"))


class _Batch:
    """A batch of binary values read side by side, each at a position of its own."""

    def __init__(self, values: pa.Array, start: int):
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
        # Padding lets a read begin anywhere up to the last value's end.
        body = np.frombuffer(data, np.uint8)[: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        self.data = np.concatenate((body, np.zeros(16, np.uint8)))
        self.pos, self.end = offsets[:-1] + start - 1, offsets[1:]
        self.ok = self.pos <= self.end

    @cached_property
    def high_bytes(self) -> np.ndarray:
        """How many bytes before each position are not ASCII; counted once for all text fields."""
        return np.concatenate(([0], np.cumsum(self.data >= 128)))

    def varint(self, rows: np.ndarray) -> np.ndarray:
        """Zigzag varint of each of ``rows``; rows where it is cut short or too long are not ok."""
        raw, open_ = np.zeros(len(self.pos), np.uint64), rows & self.ok
        done = ~open_
        for k in range(MAX_VARINT_BYTES):
            at = self.pos + k
            open_ = open_ & (at < self.end)
            byte = self.data[np.where(open_, at, 0)]
            raw[open_] |= (byte[open_] & 0x7F).astype(np.uint64) << np.uint64(7 * k)
            last = open_ & (byte < 128)
            self.pos = np.where(last, at + 1, self.pos)
            done |= last
            open_ = open_ & ~last
            if not open_.any():
                break
        self.ok &= done
        return (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64)

    def fixed(self, rows: np.ndarray, kind: str) -> np.ndarray:
        """Little-endian number of each of ``rows``."""
        width = np.dtype(kind).itemsize
        self.ok &= ~rows | (self.pos + width <= self.end)
        use = rows & self.ok
        at = np.where(use, self.pos, 0)
        self.pos = np.where(use, self.pos + width, self.pos)
        return self.data[at[:, None] + np.arange(width)].view(kind).ravel()

    def text(self, rows: np.ndarray, check_utf8: bool) -> tuple[np.ndarray, np.ndarray]:
        """Begin and length of the text of each of ``rows``."""
        size = self.varint(rows)
        self.ok &= ~rows | ((size >= 0) & (size <= self.end - self.pos))
        begin, size = self.pos, np.where(rows & self.ok, size, 0)
        self.pos = begin + size
        if check_utf8:
            high = self.high_bytes
            for i in np.flatnonzero(high[np.minimum(self.pos, len(self.data))] > high[np.minimum(begin, len(self.data))]):
                try:
                    self.data[begin[i] : begin[i] + size[i]].tobytes().decode()
                except UnicodeDecodeError:
                    self.ok[i] = False
        return begin, size

    def texts(self, begin: np.ndarray, size: np.ndarray, valid: np.ndarray) -> pa.Array:
        size = np.where(valid, size, 0)
        offsets = np.concatenate(([0], np.cumsum(size)))
        data = self.data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)]
        mask = pa.py_buffer(np.packbits(valid, bitorder="little"))
        return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data), mask)


def _decoder(layouts, reader: tuple[ReaderField, ...], start: int, exact_end: bool, check_utf8: bool):
    targets = [resolve(fields, reader) for fields in layouts]

    def decode(values: pa.Array, layout: pa.Array) -> pa.Array:
        batch = _Batch(values, start)
        chosen = layout.fill_null(-1).to_numpy(zero_copy_only=False)
        batch.ok &= (chosen >= 0) & ~values.is_null().to_numpy(zero_copy_only=False)
        n = len(values)
        found = {f.name: (np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)) if f.type == "string"
                 else (np.zeros(n, np.dtype(NUMBERS[f.type][1])), np.zeros(n, bool)) for f in reader}
        lacking = {f.name: chosen >= 0 for f in reader}
        for i, fields in enumerate(layouts):
            rows = chosen == i
            for field, target in zip(fields, targets[i]):
                here = rows.copy()
                if field.nullable:
                    branch = batch.varint(rows)
                    batch.ok &= ~rows | (branch == 0) | (branch == 1)
                    here &= branch != field.null_branch
                if field.type == "null":
                    continue
                if field.type == "string":
                    got = batch.text(here, check_utf8)
                else:
                    got = (batch.varint(here) if field.type in ("int", "long") else batch.fixed(here, NUMBERS[field.type][1]),)
                if target is None:
                    continue
                lacking[target] = lacking[target] & ~rows
                for column, part in zip(found[target], (*got, here)):
                    column[here] = part[here]
        ok = batch.ok & ((batch.pos == batch.end) if exact_end else True)
        columns = []
        for f in reader:
            *parts, valid = found[f.name]
            column = batch.texts(*parts, valid & ok) if f.type == "string" else pa.array(parts[0], mask=~(valid & ok))
            if f.default is not None:
                column = pc.if_else(pa.array(lacking[f.name] & ok), pa.scalar(f.default, column.type), column)
            columns.append(column)
        return pa.StructArray.from_arrays([*columns, pa.array(ok)], [*[f.name for f in reader], "ok"])

    return decode


def as_written(layouts) -> tuple[ReaderField, ...]:
    """Every field of the layouts, read as the type that it has there."""
    types: dict[str, str] = {}
    for field in (f for fields in layouts for f in fields if f.type != "null"):
        if types.setdefault(field.name, field.type) != field.type:
            raise ValueError(f"field {field.name!r} has different types in different schemas")
    return tuple(ReaderField(n, t) for n, t in types.items())


def decode(
    value: Column, layout: Column, layouts, start: int, *, reader: tuple[ReaderField, ...] | None = None,
    exact_end: bool = True, check_utf8: bool = True,
) -> Column:
    """Decode one Avro datum from byte ``start`` of each value, under ``layouts[layout]``.

    Returns a struct of the ``reader``'s fields (default: ``as_written``) and ``ok``: whether
    the datum is complete, every string is valid UTF-8 (if ``check_utf8``) and, with
    ``exact_end``, no bytes are left over. Fields are null unless ok. A null layout or value
    is not ok.
    """
    reader = as_written(layouts) if reader is None else reader
    kinds = {"string": T.StringType()} | {k: v[0] for k, v in NUMBERS.items()}
    result = T.StructType([T.StructField(f.name, kinds[f.type]) for f in reader] + [T.StructField("ok", T.BooleanType())])
    # Not deterministic as far as Spark knows: else filters on decoded fields decode once more.
    decoder = F.arrow_udf(_decoder(layouts, reader, start, exact_end, check_utf8), result).asNondeterministic()
    return decoder(value, layout)


def decode_record(df: DataFrame, fields: tuple[AvroField, ...], binary_col: str, start: int, prefix: str, **checks) -> DataFrame:
    """Add ``{prefix}ok`` and ``{prefix}{field}`` of every field, decoded as by ``decode``."""
    df = df.withColumn(f"{prefix}_", decode(F.col(binary_col), F.lit(0), [fields], start, **checks))
    names = [f.name for f in fields if f.type != "null"]
    return df.withColumns({f"{prefix}{n}": F.col(f"{prefix}_")[n] for n in [*names, "ok"]}).drop(f"{prefix}_")


# ---------------------------------------------------------------------------
# encoding


def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def varint_hex(n: Column) -> Column:
    """Hex text of the zigzag varint of a non-negative int ``n`` (at most 2^31 - 1)."""
    z = n.cast("long") * 2
    parts = []
    for k in range(LENGTH_VARINT_BYTES):
        chunk = F.shiftright(z, 7 * k).bitwiseAND(0x7F)
        more = F.shiftright(z, 7 * (k + 1)) > 0
        byte = F.when(more, chunk.bitwiseOR(0x80)).otherwise(chunk)
        parts.append(F.when((k == 0) | (F.shiftright(z, 7 * k) > 0), _hex_byte(byte)).otherwise(F.lit("")))
    return F.concat(*parts)


def string_hex(s: Column) -> Column:
    """Hex text of an Avro string: varint byte length, then UTF-8 bytes."""
    return F.concat(varint_hex(F.octet_length(s)), F.hex(s.cast("binary")))


def float_bits(v: Column) -> Column:
    """32-bit IEEE 754 pattern (as a long) of a float column; NaN gives 0x7FC00000."""
    x = v.cast("double")
    a = F.abs(x)
    e0 = F.floor(F.log2(a)).cast("int")
    e1 = F.when(a < F.pow(F.lit(2.0), e0), e0 - 1).otherwise(e0)
    e = F.when(a >= F.pow(F.lit(2.0), e1 + 1), e1 + 1).otherwise(e1)
    normal_man = ((a / F.pow(F.lit(2.0), e) - 1.0) * F.lit(float(1 << 23))).cast("long")
    sub_man = (a * F.lit(2.0**149)).cast("long")
    negative = (x < 0) | ((x == 0) & (x.cast("string").startswith("-")))
    sign = F.when(negative, F.lit(1 << 31).cast("long")).otherwise(F.lit(0).cast("long"))
    mag = (
        F.when(F.isnan(x), F.lit(0x7FC00000).cast("long"))
        .when(a == float("inf"), F.lit(0x7F800000).cast("long"))
        .when(a == 0, F.lit(0).cast("long"))
        .when(a < 2.0**-126, sub_man)
        .otherwise(F.shiftleft((e + 127).cast("long"), 23).bitwiseOR(normal_man))
    )
    return F.when(F.isnan(x), mag).otherwise(sign.bitwiseOR(mag))


def float_hex(v: Column) -> Column:
    """Hex text of an Avro float: 4 little-endian bytes."""
    bits = float_bits(v)
    return F.concat(*[_hex_byte(F.shiftright(bits, 8 * k).bitwiseAND(0xFF)) for k in range(4)])


def frame_header_hex(schema_id: int) -> str:
    """Hex text of a frame header: magic byte 00, then the 4-byte big-endian schema id."""
    if not 0 <= schema_id <= 0xFFFFFFFF:
        raise ValueError("schema id must fit in 4 unsigned bytes")
    return "00" + format(schema_id, "08X")


def encode_reading(name: Column, timestamp: Column, value: Column, schema_id: int | None = 1) -> Column:
    """Binary message of a (name string, timestamp string, value float) record.

    With ``schema_id`` the record is framed (magic byte and id first);
    with ``None`` it is the bare Avro datum.
    """
    body = F.concat(string_hex(name), string_hex(timestamp), float_hex(value.cast("float")))
    if schema_id is not None:
        body = F.concat(F.lit(frame_header_hex(schema_id)), body)
    return F.unhex(body)
