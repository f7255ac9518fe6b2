"""Training-data jobs over the tables of one folder: ``(spark, folder) -> DataFrame``.

Each job applies one operator of this package to its whole table and returns one row
per document, page or conversation, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    chat_format,
    decontaminate,
    fill_middle,
    hard_negatives,
    host_rules,
    language_crf,
    line_dedup,
    mixing,
    quality_cnn,
    repeats,
    sharding,
    shingle_join,
    warc_chunks,
)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it passes, its host considered."""
    verdicts = host_rules.judge(read_table(spark, folder, "documents"))
    return verdicts.select("doc_id", *host_rules.MEASURES, "base_failed", "kept", "host", "host_rate")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the weighted mix takes each document, in words."""
    mix = mixing.mix(read_table(spark, folder, "documents"), carry=False)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in 16 shuffled shards of equal row count and list where each went."""
    text = F.coalesce("row.text", F.lit(""))
    return sharding.write_shards(read_table(spark, folder, "documents"), 16).select(
        F.col("row.doc_id").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because many documents have them."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "widest")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, of the turns read back from it and of what
    a model is to learn. ``turns`` has conv_id, turn, role, text."""
    whole = chat_format.format_conversations(turns)
    read = whole.select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("segments")).alias("loss"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    path = warc_chunks.write_archive(read_table(spark, folder, "pages"))

    def page_id(record: str) -> Column:
        return F.regexp_extract(record, "^urn:page:(.*)$", 1).try_cast("long")

    return warc_chunks.read_chunks(spark, path).where("last").select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _held_out() -> Column:
    """Whether a document is kept from training, to measure the accuracy: one in four."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document's whole text, learned from three quarters of the labelled
    documents; the rest (``held_out``) measures the accuracy."""
    documents = read_table(spark, folder, "documents")
    held_out = _held_out()
    model = spark.sparkContext.broadcast(language_crf.learn(documents.where(~held_out)))
    found = documents.select(
        "doc_id", held_out.alias("held_out"), language_crf.detect_language(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.switches")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return shingle_join.near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because the passage stands in an earlier one."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text read back from it."""
    made = fill_middle.rearrange(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str, good_from: float = 0.7) -> DataFrame:
    """Probability that each document is good, learned from three quarters of the labelled
    documents; ``predicted`` is 1 from ``good_from`` on."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    network = spark.sparkContext.broadcast(quality_cnn.learn(documents, labels.where(~_held_out())))
    scored = documents.select("doc_id", _held_out().alias("held_out"), quality_cnn.quality(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector, searched among all. ``vectors`` has vec_id,
    embedding, label."""
    return hard_negatives.mine(vectors, F.col("id") % 100 == 0)
