r"""Format conversations as training text, with column expressions only.

A conversation's turns are sorted and written one after another::

    ### user
    first text<more>second text</turn>
    ### assistant
    answer</turn>

Adjacent turns of one role share a header, with ``<more>`` between their texts. A text
that holds a control string gets a backslash inside it (``<\/turn>``), and its own
backslashes are doubled, so ``read_turns`` gives back exactly what went in.

A null text or role is an empty one. Turns sort by number, null first; equal numbers by
role, then text. Rows that repeat are turns of their own. Rows without a conversation
id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, MORE, END = "### ", "<more>", "</turn>"
LEARNED_ROLE = "assistant"

# Control strings inside texts, and what stands for them.
ESCAPES = {HEADER: "#\\## ", MORE: "<\\more>", END: "<\\/turn>"}
# A role ends at the first line feed.
ROLE_ESCAPES = {**ESCAPES, "\n": "<\\lf>"}


def escape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for control, safe in escapes.items():
        text = F.replace(text, F.lit(control), F.lit(safe))
    return text


def unescape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    for control, safe in escapes.items():
        text = F.replace(text, F.lit(safe), F.lit(control))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, segments, formatted.

    ``turns`` has conv_id, turn, role, text. ``segments`` are the pieces of the formatted
    text in order, each with ``loss``: whether a model is to learn it. Loss pieces hold
    the assistant's (escaped) texts and nothing else.
    """
    sorted_turns = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), "text"))).alias("t")
    )
    # A turn beside one of its own role leaves out the header or the end mark.
    roles = F.transform("t", lambda x: x["role"])
    edges = F.arrays_zip(
        F.col("t").alias("t"),
        F.concat(F.array(F.lit(None).cast("string")), roles).alias("before"),
        F.concat(F.slice(roles, 2, F.greatest(F.size("t"), F.lit(1))), F.array(F.lit(None).cast("string"))).alias("after"),
    )

    def pieces(x: Column) -> Column:
        role = x["t"]["role"]
        head = F.when(x["before"].eqNullSafe(role), MORE).otherwise(
            F.concat(F.lit(HEADER), escape(role, ROLE_ESCAPES), F.lit("\n"))
        )
        tail = F.when(x["after"].eqNullSafe(role), "").otherwise(END + "\n")
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(x["t"]["text"]).alias("text"), (role == LEARNED_ROLE).alias("loss")),
            F.struct(tail.alias("text"), F.lit(False).alias("loss")),
        )

    zipped = sorted_turns.select("conv_id", F.slice(edges, 1, F.size("t")).alias("e"))
    cut = zipped.select("conv_id", F.flatten(F.transform("e", pieces)).alias("segments"))
    return cut.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""

    def block(b: Column) -> Column:
        role = F.substring_index(b, "\n", 1)
        texts = F.split(F.substr(b, F.length(role) + 2), MORE)
        name = unescape(F.substr(role, F.lit(len(HEADER) + 1)), ROLE_ESCAPES)
        return F.transform(texts, lambda t: F.struct(name.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(formatted, END + "\n"), lambda b: b != ""), block))


def loss_text(segments: Column) -> Column:
    """All text that a model is to learn, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
