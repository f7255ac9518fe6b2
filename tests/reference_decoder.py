"""A plain-Python reading of the message frame rules, used as an independent check.

It walks each message byte by byte, one message at a time: slow, but simple
enough to trust when comparing with the Spark jobs on small tables.
"""

import datetime as dt
import json
import re
import struct

EXACT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


class Bad(Exception):
    pass


def _varint(b: bytes, i: int):
    shift = raw = 0
    for k in range(5):
        if i + k >= len(b):
            raise Bad("short")
        x = b[i + k]
        raw |= (x & 0x7F) << shift
        shift += 7
        if x < 128:
            return (raw >> 1) ^ -(raw & 1), i + k + 1
    raise Bad("long varint")


def _string(b: bytes, i: int):
    n, i = _varint(b, i)
    if n < 0 or i + n > len(b):
        raise Bad("string")
    raw = b[i : i + n]
    try:
        return raw.decode("utf-8"), i + n
    except UnicodeDecodeError as e:
        raise Bad("utf8") from e


def layout(schema_json: str):
    out = []
    for f in json.loads(schema_json)["fields"]:
        t = f["type"]
        out.append((f["name"], tuple(t) if isinstance(t, list) else t))
    return out


def decode(payload: bytes, fields):
    rec, i = {}, 0
    for name, t in fields:
        if isinstance(t, tuple):
            br, i = _varint(payload, i)
            if br not in (0, 1):
                raise Bad("branch")
            t = t[br]
            if t == "null":
                rec[name] = None
                continue
        if t == "string":
            rec[name], i = _string(payload, i)
        elif t == "float":
            if i + 4 > len(payload):
                raise Bad("float")
            rec[name] = struct.unpack("<f", payload[i : i + 4])[0]
            i += 4
        else:
            raise NotImplementedError(t)
    if i != len(payload):
        raise Bad("leftover")
    return rec


def parse_ts(text):
    if text is None or not EXACT.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def classify(topic, value, registry):
    """(reason, record) for one message; registry maps (subject, id) to a field layout."""
    if value is None or len(value) < 6:
        return "short_frame", None
    if value[0] != 0:
        return "bad_magic", None
    sid = int.from_bytes(value[1:5], "big")
    fields = registry.get((topic + "-value", sid))
    if fields is None:
        return "unknown_schema", None
    try:
        rec = decode(value[5:], fields)
    except Bad:
        return "bad_payload", None
    if parse_ts(rec.get("timestamp")) is None:
        return "bad_timestamp", rec
    return "ok", rec
