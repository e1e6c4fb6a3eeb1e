"""Training examples from the event log of a chat service.

The log holds what happened: answers arrive as streamed deltas, messages are
edited, answers are generated anew. Folding the events of a conversation in
order gives its final messages, which are then rendered with turn markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Markers around every turn: start, role, text, end.
TURN_START = "<|start|>"
TEXT_START = "<|text|>"
TURN_END = "<|end|>"
# Control strings that a text must not smuggle in: the opening character and
# the rest, between which the escape puts one more backslash.
OPENING = r"([<\[])"
REST = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break every control string of a text; ``unescape`` restores the text."""
    return F.regexp_replace(text, OPENING + r"(\\*)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + REST, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of every conversation.

    Takes conv_id, seq (order within the conversation), message, kind, role
    and text. A ``delta`` adds its text to the message; an ``edit`` replaces
    the text; ``regenerate`` drops it, and deltas follow. Returns conv_id,
    message, role (the last one given) and text; both are empty where no event
    gave one. Events of equal seq apply in the order of their kind and text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.when(F.col("kind") != "delta", F.struct("seq", "kind", event["text"]))
    folded = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(event)).alias("events"),
        F.max(restart).alias("restart"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"))
    live = F.filter("events", lambda e: F.col("restart").isNull()
                    | (F.struct(e["seq"], e["kind"], e["text"]) >= F.col("restart")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render_conversations(messages: DataFrame) -> DataFrame:
    """One training example per conversation, as segments of text.

    The segments joined are the formatted conversation; the loss covers those
    whose ``loss`` is true, the texts of the assistant. Returns conv_id and
    segments (array of text, loss).
    """
    turns = messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return turns.select("conv_id", F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(TURN_START), escape(turn["role"]), F.lit(TEXT_START)), F.lit(False)),
        segment(escape(turn["text"]), turn["role"] == "assistant"),
        segment(F.lit(TURN_END), F.lit(False))))).alias("segments"))


def format_events(events: DataFrame) -> DataFrame:
    """Fold an event log and render its conversations."""
    return render_conversations(fold_events(events))


def formatted_text(segments: str | Column = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(formatted: Column) -> Column:
    """Read roles and texts back from a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda turn: turn != "")
    fields = F.transform(turns, lambda turn: F.split(turn, r"<\|text\|>"))
    return F.transform(fields, lambda f: F.struct(
        unescape(F.substring(f[0], len(TURN_START) + 1, 2**31 - 1)).alias("role"),
        unescape(f[1]).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Lengths and digests of formatted conversations, read back from them.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line
    feed per turn), loss_chars and loss_sha256 (of the text that the loss
    covers) and formatted_chars.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")
    turn_lines = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (examples.withColumn("formatted", formatted_text())
            .select("conv_id", parse_turns(F.col("formatted")).alias("turns"), loss.alias("loss"),
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turn_lines, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
