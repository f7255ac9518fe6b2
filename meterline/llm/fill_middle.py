"""Fill-in-the-middle training texts: cut each text in three and put the middle last.

A text is cut only between units: a run of ASCII letters, or any other single code point.
Finding the cuts takes no loop over characters. The UTF-8 bytes of many texts are viewed as
64-bit words; a few word-wide additions and masks set the top bit of each byte that ends a
unit; counting the bits of every word and summing the counts tells in which word a unit
ends, and clearing that word's lower bits finds the byte.

The pieces are written with a marker before each, in one of two orders:

``psm``    prefix, suffix, middle
``spm``    suffix, prefix, middle
``plain``  the text as it was: when it is empty, holds a marker, or is drawn to stay whole

Where a text is cut and in which form it is written follows from a hash of its id, so a
rerun agrees. Null texts are treated as empty ones, and a null id as an empty text.
Repeated rows give repeated results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import textscan

U = np.uint64
_ONES = 0x0101010101010101
_TOP = U(0x80 * _ONES)
_LOW = U(0x7F * _ONES)
_CASE = U(0x20 * _ONES)
# Added to a 7-bit value, these set the top bit from "a" on, and from the sign after "z" on.
_FROM_A = U((0x80 - ord("a")) * _ONES)
_PAST_Z = U((0x80 - ord("z") - 1) * _ONES)


@dataclass(frozen=True)
class Format:
    """Markers before the pieces, the share of texts left whole and, of the others, that
    with the suffix first (both in percent), and the seed of all draws."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain_percent: int = 10
    suffix_first_percent: int = 20
    seed: int = 1


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Marks of the bytes that follow, moved to the bytes before them."""
    out = marks >> U(8)
    out[:-1] |= marks[1:] << U(56)
    return out


class Units:
    """Where the units of a slice of texts end, as the top bits of 64-bit words."""

    def __init__(self, scan: textscan.Scan):
        size = len(scan.data)
        padded = np.zeros((size // 8 + 2) * 8, np.uint8)
        padded[:size] = scan.data
        word = padded.view("<u8")
        folded = (word | _CASE) & _LOW
        letter = (folded + _FROM_A) & ~(folded + _PAST_Z) & ~word & _TOP
        inside = word & ~(word << U(1)) & _TOP  # second and later bytes of a code point
        ends = _TOP & ~_next_byte(inside) & ~(letter & _next_byte(letter))
        by_byte = ends.view(np.uint8)
        by_byte[size:] = 0
        by_byte[scan.offsets[1:][np.diff(scan.offsets) > 0] - 1] = 0x80
        self.ends, self.begins = ends, _TOP & ~inside
        self._ends_before, self._begins_before = self._summed(ends), self._summed(self.begins)

    @staticmethod
    def _summed(marks: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))

    @staticmethod
    def _rank(marks: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Marked bytes before each byte position."""
        word, below = at >> 3, (U(1) << (at & 7).astype(np.uint64) * U(8)) - U(1)
        return before[word] + np.bitwise_count(marks[word] & below)

    def ended(self, at: np.ndarray) -> np.ndarray:
        """Units that end before each byte position."""
        return self._rank(self.ends, self._ends_before, at)

    def code_points(self, at: np.ndarray) -> np.ndarray:
        """Code points that begin before each byte position."""
        return self._rank(self.begins, self._begins_before, at)

    def after(self, unit: np.ndarray) -> np.ndarray:
        """Byte position right after the n-th unit of the slice (from 1)."""
        word = np.searchsorted(self._ends_before, unit, "left") - 1
        left, marks = unit - self._ends_before[word], self.ends[word]
        for _ in range(7):  # drop the marks before the wanted one
            marks = np.where(left > 1, marks & (marks - U(1)), marks)
            left = left - 1
        lowest = marks & (~marks + U(1))
        return word * 8 + (np.bitwise_count(lowest - U(1)) >> 3) + 1


def _cut(scan: textscan.Scan, first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    units = Units(scan)
    start, end = scan.offsets[:-1], scan.offsets[1:]
    before = units.ended(start)
    n = units.ended(end) - before
    a, b = first % (n + 1), second % (n + 1)
    points = [units.code_points(start)]
    for cut in (np.minimum(a, b), np.maximum(a, b)):
        place = start.copy()
        some = cut > 0
        place[some] = units.after((before + cut)[some])
        points.append(units.code_points(place))
    return [n, points[1] - points[0], points[2] - points[1]]


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("units", "prefix_chars", "middle_chars")]))
def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each whole text, and the code points of its prefix and its middle. The two
    draws, each modulo the number of units + 1, are the units before the two cuts."""
    first, second = (d.to_numpy(zero_copy_only=False) for d in (first, second))
    parts = []
    for scan in textscan.scans(text):
        rows = slice(scan.first_row, scan.first_row + len(scan))
        parts.append(_cut(scan, first[rows], second[rows]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["units", "prefix_chars", "middle_chars"])


def rearrange(documents: DataFrame, form: Format = Format()) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, units, form, prefix_chars and
    middle_chars (null when plain), output (the training text)."""
    key = F.sha2(F.concat(F.lit(f"{form.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_key", 1 + 8 * i, 8), 16, 10).cast("long").alias(f"_draw{i}") for i in range(4)]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"), key.alias("_key"))
    rows = rows.select("doc_id", "_text", *draws)
    rows = rows.select("*", cuts("_text", "_draw0", "_draw1").alias("_cut"))
    markers = [F.lit(m) for m in (form.prefix, form.suffix, form.middle)]
    whole = (F.col("_text") == "") | (F.col("_draw2") % 100 >= 100 - form.plain_percent)
    for marker in markers:
        whole = whole | F.contains("_text", marker)
    name = F.when(whole, "plain").when(F.col("_draw3") % 100 < form.suffix_first_percent, "spm").otherwise("psm")
    a, b = F.col("_cut.prefix_chars").cast("int"), F.col("_cut.middle_chars").cast("int")
    text = F.col("_text")
    prefix = F.concat(markers[0], F.substring(text, F.lit(1), a))
    middle = F.concat(markers[2], F.substring(text, a + 1, b))
    suffix = F.concat(markers[1], F.substring(text, a + b + 1, F.length(text)))
    rows = rows.withColumn("form", name)
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle))
    )
    split = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.col("_cut.units").alias("units"), "form",
        F.when(split, F.col("_cut.prefix_chars")).alias("prefix_chars"),
        F.when(split, F.col("_cut.middle_chars")).alias("middle_chars"), output.alias("output"),
    )


def restore(output: Column, name: Column, form: Format = Format()) -> Column:
    """The text that ``rearrange`` made ``output`` from, given the form it chose."""
    markers = [F.lit(m) for m in (form.prefix, form.middle, form.suffix)]

    def piece(marker: Column) -> Column:
        rest = F.split_part(output, marker, F.lit(2))
        for other in markers:
            rest = F.split_part(rest, other, F.lit(1))
        return rest

    return F.when(name == "plain", output).otherwise(F.concat(*map(piece, markers)))
