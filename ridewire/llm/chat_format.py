"""Chat conversations rendered with a turn template that reads back exactly.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``.  Every rendered
conversation is parsed again.  If the turns that come out differ from those
that went in, because a text or role holds control strings itself, it is
rendered with those strings escaped, which the parser undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Add a backslash inside every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``: take one backslash out of each such string."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the line break, so line breaks in it are written as ``%0A``."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _render(turns: Column) -> Column:
    return F.concat_ws("", F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))))


def _pieces(formatted: Column) -> Column:
    """Role and text of each turn as written, escapes included."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != "")
    return F.transform(turns, lambda t: F.struct(
        F.substring_index(t, "\n", 1).alias("role"),
        F.regexp_replace(F.regexp_replace(t, r"\A[^\n]*\n", ""), r"<\|im_end\|>\n\z", "").alias("text")))


def parse_chat(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of ``role`` and ``text``."""
    return F.transform(_pieces(formatted), lambda t: F.struct(
        _unescape_role(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Where the texts of a role stand in a rendered conversation: ``start`` (from 0) and ``length`` in characters."""
    around = len(START) + 1 + len(END) + 1
    state = "struct<at: int, spans: array<struct<start: int, length: int>>>"
    empty = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state)

    def add(seen: Column, turn: Column) -> Column:
        start = seen["at"] + F.lit(len(START) + 1) + F.length(turn["role"])
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        spans = F.when(_unescape_role(turn["role"]) == role, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct((seen["at"] + around + F.length(turn["role"]) + F.length(turn["text"])).alias("at"), spans.alias("spans")).cast(state)

    return F.aggregate(_pieces(formatted), empty, add, lambda seen: seen["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One rendered text per conversation, with the spans a loss is taken over.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are in order of ``turn``, then role and text, nulls first;
    repeated rows are turns of their own and null roles and texts are empty.
    Rows with a null conv_id form one conversation.  An empty table gives an
    empty result.  A conversation becomes one text, so its turns meet in one
    task; only conversations as a whole are dealt out.

    Returns ``conv_id``, ``formatted`` and ``spans`` of the assistant's texts.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    whole = whole.select("conv_id", source.alias("turns")).withColumn("plain", _render(F.col("turns")))
    escaped = F.transform("turns", lambda t: F.struct(_escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    same = parse_chat(F.col("plain")) == F.col("turns")
    whole = whole.select("conv_id", F.when(same, F.col("plain")).otherwise(_render(escaped)).alias("formatted"))
    return whole.select("conv_id", "formatted", loss_spans(F.col("formatted")).alias("spans"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of every conversation's turns and loss text, read back from its rendering."""
    done = format_conversations(turns).withColumn("turns", parse_chat(F.col("formatted")))
    # spans are read from the text itself; substring counts from 1
    loss = F.concat_ws("", F.transform("spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))))
    flat = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return done.withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
