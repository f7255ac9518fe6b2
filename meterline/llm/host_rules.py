"""Quality rules whose verdict also weighs the document's host.

Each document is measured once (word count, symbols, repeated lines and word
windows) and fails the base rules when it is too short or too repetitive. The
failures are summed per host; a host's failure rate is shrunk towards the rate of
all hosts with a beta prior fitted to them, so a host with few documents is judged
mostly by the others. A host fails when its shrunk rate stands far out from those of all hosts, or
when nearly all of its documents fail. Documents of failed hosts go as well.

Null and empty texts have no words and fail the base rules. Documents without a
host are judged together, as one host. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored
from . import textscan

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# Bytes that begin a code point and belong to a word.
_IS_WORD_CHAR = ~textscan.SPACE & ((np.arange(256) & 0xC0) != 0x80)


@dataclass(frozen=True)
class Limits:
    """A document fails below ``min_words``, or when more than ``max_repeat_percent`` of
    its words lie in repeated three-word windows.

    A host fails when its shrunk failure rate is above ``max_host_rate``, or above
    ``min_host_rate`` and more than ``host_spread`` typical deviations over the median host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_rate: float = 0.9
    min_host_rate: float = 0.3
    host_spread: float = 5.0


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur twice or more in their row; which are repeats, all but one of each kind."""
    own = hashes ^ textscan.mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    out = np.zeros(len(own), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    later = np.zeros(len(own), bool)
    later[order[1:][same]] = True
    return out, later


def _measure(scan: textscan.Scan) -> list[np.ndarray]:
    found = textscan.words(scan)
    sums = scan.running_hash()
    hashes = textscan.Scan.span_hash(sums, found.start, found.end)

    row = found.row
    whole = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    windows = textscan.mix(hashes[whole] * np.uint64(3) + textscan.mix(hashes[whole + 1] * np.uint64(5) + textscan.mix(hashes[whole + 2])))
    again, _ = _repeated(windows, row[whole])
    covered = np.zeros(len(row), bool)
    for j in range(3):
        covered[whole[again] + j] = True

    cut = textscan.lines(scan)
    solid = np.concatenate(([0], np.cumsum(~textscan.SPACE[scan.data])))
    worded = solid[cut.end] > solid[cut.start]
    line_row = cut.row[worded]
    _, later = _repeated(textscan.Scan.span_hash(sums, cut.start[worded], cut.end[worded]), line_row)

    n = len(scan)
    return [
        found.counts,
        _per_row(_IS_WORD_CHAR[scan.data], scan.offsets),
        _per_row(_IS_SYMBOL[scan.data], scan.offsets),
        np.bincount(line_row[later], minlength=n),
        np.bincount(row[covered], minlength=n),
    ]


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    """The measures of each whole text."""
    parts = [_measure(s) for s in textscan.scans(text)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))


def base_failed(measured: Column, limits: Limits = Limits()) -> Column:
    n = measured["n_words"]
    return (n < limits.min_words) | (100 * measured["n_repeat_words"] > limits.max_repeat_percent * n)


def host_rates(failures: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk with an empirical beta prior.

    ``failures`` has one row per document: host, failed. The prior has the mean rate
    of all documents; its weight (in documents) follows from how far the hosts' rates
    spread beyond what chance alone gives. Returns host, documents, failures, rate.
    """
    hosts = failures.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    n, f = F.col("documents"), F.col("failures")
    pooled = hosts.agg(
        F.sum(n).alias("all"), F.sum(f).alias("bad"), F.count(n).alias("hosts"),
        F.sum(n * n).alias("squares"), F.sum(f * f / n).alias("spread"),
    )
    total, mean = F.col("all"), F.col("bad") / F.col("all")
    within = F.greatest(mean * (1 - mean), F.lit(1e-9))
    # Method of moments for the correlation between documents of one host.
    between = F.col("spread") - total * mean * mean - (F.col("hosts") - 1) * within
    share = between / (F.greatest(total - F.col("squares") / total - (F.col("hosts") - 1), F.lit(1e-9)) * within)
    share = F.least(F.greatest(share, F.lit(1e-3)), F.lit(0.5))
    prior = pooled.select(mean.alias("mean"), ((1 - share) / share).alias("weight"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is one row
        "host", "documents", "failures", ((f + F.col("mean") * F.col("weight")) / (n + F.col("weight"))).alias("rate")
    )


def judged_hosts(failures: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``host_rates`` with ``host_failed``: which hosts stand out from the others."""
    rates = stored(host_rates(failures), "host-rates")
    # Two passes over one row per host; each gives a single row.
    middle = rates.agg(F.percentile_approx("rate", 0.5, 1000).alias("middle"))
    apart = F.percentile_approx(F.abs(F.col("rate") - F.col("middle")), 0.5, 1000)
    usual = rates.join(F.broadcast(middle)).groupBy("middle").agg(apart.alias("apart"))
    limit = F.greatest(F.col("middle") + limits.host_spread * F.col("apart"), F.lit(limits.min_host_rate))
    failed = F.col("rate") > F.least(limit, F.lit(limits.max_host_rate))
    judged = rates.join(F.broadcast(usual)).select("host", "documents", "failures", "rate", failed.alias("host_failed"))
    return stored(judged, "judged-hosts")  # of known size: documents needn't move to their hosts


def judge(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Measures and verdict of every document: doc_id, host (the source column), the
    measures, base_failed, host_rate, kept. One row per row of ``documents``."""
    measured = stored(
        documents.select("doc_id", F.col("source").alias("host"), measures("text").alias("m")).select(
            "doc_id", "host", "m.*", base_failed(F.col("m"), limits).alias("base_failed")
        ),
        "document-measures",
    )
    rates = judged_hosts(measured.select("host", F.col("base_failed").alias("failed")), limits)
    rates = rates.select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"), "host_failed")
    return measured.join(rates, measured["host"].eqNullSafe(rates["_host"]), "left").select(
        measured["*"], "host_rate",
        (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"),
    )


def keep_good(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    rows = documents.select(
        F.struct("*").alias("row"), F.col("source").alias("host"), base_failed(measures("text"), limits).alias("failed")
    )
    bad = judged_hosts(rows.select("host", "failed"), limits).where("host_failed").select(F.col("host").alias("_host"))
    return rows.where(~F.col("failed")).join(bad, F.col("host").eqNullSafe(F.col("_host")), "left_anti").select("row.*")
