"""Chat transcripts from an event log.

A conversation is a log of events, in the order of their sequence numbers:

* message: a message appears with its text
* delta: more text streams in at the message's end
* edit: the message's text is replaced
* regenerate: the message's text is dropped; its new version follows as deltas

The log is folded into final messages, and these are rendered with a template:

    ### role: text</turn>

followed by a line feed. Control strings inside texts and roles are escaped so
that a rendered conversation splits at its marks and gives back every text
exactly. Rendered conversations come as segments that say whether a model is
trained on them (the loss mask): only assistants' texts are.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, COLON, CLOSE = "### ", ": ", "</turn>"
END = CLOSE + "\n"
TRAINED_ROLE = "assistant"
#: What stands for control strings inside texts. The backslash comes first when
#: escaping and last when reading back: every other escape has its own letter,
#: and an original backslash is always followed by b.
ESCAPES = (("\\", "\\b"), (CLOSE, "\\e"), (OPEN, "\\o"), (COLON, "\\c"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, seq, role, text) from events(conv_id, message, seq,
    kind, role, text): what each message says in the end. seq and role are those
    of its first event that has one. Nulls in text are empty. An unknown kind
    counts as a delta. Events of a message with equal seq are taken in the order
    of kind from message to delta, then by text."""
    resets = F.array(*map(F.lit, ("message", "regenerate", "edit")))
    order = F.array_position(resets, F.coalesce("kind", F.lit("")))
    rank = F.when(order == 0, 9).otherwise(order)
    text = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    event = F.struct("seq", rank.alias("rank"), text.alias("text"))
    role = F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"]
    folded = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("events"), F.min("seq").alias("seq"), role.alias("role"))
    # From the last event that sets the text anew, all texts follow each other.
    sets = F.transform("events", lambda e, i: F.when(e["rank"] < 9, i + 1))
    last = F.coalesce(F.array_max(sets), F.lit(1))
    parts = F.transform(F.slice("events", last, F.size("events")), lambda e: e["text"])
    return folded.select("conv_id", "message", "seq", "role", F.array_join(parts, "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) from messages(conv_id, seq, role, text):
    one row per conversation, messages by seq (nulls first), then role and text.
    segments: (text, trained) pieces of formatted, in order, without gaps. A null
    role is empty."""
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("seq", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(COLON)), F.lit(False)),
                piece(escaped(t["text"]), t["role"] == TRAINED_ROLE),
                piece(F.lit(END), F.lit(False)),
            ),
        )
    )
    talks = talks.select("conv_id", segments.alias("segments"))
    return talks.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    turns = F.filter(F.split(formatted, END), lambda t: t != "")

    cut = lambda t: F.substring_index(t, COLON, 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.substr(cut(t), F.lit(len(OPEN) + 1))).alias("role"),
            unescaped(F.substr(t, F.length(cut(t)) + len(COLON) + 1)).alias("text"),
        ),
    )


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """What reading rendered conversations back gives, as counts and SHA-256
    digests: for comparing transcripts with their sources."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = rendered.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def table_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as an event log: each
    row is the one event of a message of its own, repeated rows too."""
    return conversations.select(
        "conv_id", F.monotonically_increasing_id().alias("message"), F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )
