"""Chat logs as training text, with DataFrame functions only.

A log is a table of events. Each event belongs to a message of a conversation: a ``delta`` adds
text to it, an ``edit`` or ``regenerate`` puts its own text in the place of all before. Folding
the events gives the final messages, which are rendered as

    <|im_start|>role
    text<|im_end|>

Inside texts a backslash breaks every string that a tokenizer may take for a control token, and
reading takes exactly that backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: What follows ``<`` or ``[`` in control strings: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break control strings in a text."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Events of finished conversations (conv_id, turn, role, text): one delta per row.

    Rows are messages in the order of their turns; rows that share a turn are ordered by role and text.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", F.row_number().over(order).alias("message"), F.lit(0).alias("seq"),
                                F.lit("delta").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of event logs (conv_id, message, seq, kind, role, text): conv_id, message, role, text.

    Events apply in the order of ``seq``, ties by text. NULL texts add nothing; a message has the
    first role that is not NULL, or an empty one.
    """
    one = W.partitionBy("conv_id", "message")
    last = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(one)
    live = events.withColumn("role", F.first("role", ignorenulls=True).over(one.orderBy("seq").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
    live = live.withColumn("last", last).where(F.col("last").isNull() | (F.col("seq") >= F.col("last")))
    parts = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "message").agg(
        F.coalesce(F.first("role"), F.lit("")).alias("role"), F.array_join(parts["text"], "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One text per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` marks what a model is trained on, the assistant's texts, as (start, length) in characters.
    """
    head = F.concat(F.lit("<|im_start|>"), F.url_encode("role"), F.lit("\n"))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit("<|im_end|>\n")))
    before = F.sum(F.length("turn")).over(W.partitionBy("conv_id").orderBy("message").rowsBetween(W.unboundedPreceding, -1))
    start = F.coalesce(before, F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    whole = turns.withColumn("span", span).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "turn"))).alias("turns"),
                                                                 F.array_sort(F.collect_list("span")).alias("loss_spans"))
    return whole.select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) as training texts; see ``render`` for the columns.

    No row is dropped: repeated turns are messages of their own. Other columns are ignored, and an
    empty table gives an empty result.
    """
    return render(fold_events(conversation_events(conversations)))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read rendered texts back: ``conv_id``, ``turns`` (role, text), ``loss_text`` (the unescaped text under the mask) and ``formatted``."""

    def turn(raw: Column) -> Column:
        role = F.substring_index(F.substring(raw, 13, 2**31 - 1), "\n", 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(F.substring(raw, F.length(role) + 14, F.length(raw))).alias("text"))

    pieces = F.split("formatted", r"<\|im_end\|>\n")
    loss = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select("conv_id", F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn).alias("turns"),
                            F.array_join(loss, "").alias("loss_text"), "formatted")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the result back and give each one's turns and loss text as counts and SHA-256 digests."""
    back = read_conversations(format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
