"""Chat formatting: fold logs of chat events into final messages and render them as training text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is ``### role: text </turn>`` and a line feed. A backslash stands before each of these strings, and each
#: backslash, inside a role or text.
HEAD, MIDDLE, END = "### ", ": ", " </turn>\n"
_CONTROL = r"(\\|### |: |</turn>)"
_ESCAPED = re.compile(r"\\(\\|### |: |</turn>)")
_TURN = re.compile(r"### ((?:[^\\:]|\\.|:(?! ))*): (.*) </turn>\n", re.DOTALL)
TRAINED_ROLE = "assistant"
_LAST = (1 << 62) - 1


def finished_turns(turns: DataFrame) -> DataFrame:
    """Events for a table of finished turns ``(conv_id, turn, role, text)``: each row opens a message of its own.

    Rows without a turn number come last; rows that share one are ordered by role, then text.
    """
    same = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    message = F.struct(F.coalesce("turn", F.lit(_LAST)).cast("long").alias("turn"), F.row_number().over(same).alias("copy"))
    return turns.select("conv_id", message["turn"].alias("seq"), F.lit("message").alias("kind"), message.alias("message"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """Rebuild each conversation's messages ``(conv_id, opened, message, role, text)`` from its events.

    ``events`` has ``conv_id, seq, kind, message, role, text``; ``message`` names
    the message that an event is about. In order of ``seq``:

    - ``message`` opens a message, and ``edit`` replaces its text;
    - ``delta`` appends a streamed piece to it;
    - ``regenerate`` clears its text and drops all messages opened after it.

    A message's role is the last one given; null roles and texts are empty. An
    unknown kind counts as a delta. Events are grouped by message, and messages
    are compared by two numbers each, so a conversation is never held as a whole.
    """
    seq = F.coalesce("seq", F.lit(_LAST))
    events = events.withColumns({"seq": seq, "text": F.coalesce("text", F.lit(""))})
    starts = F.col("kind").isin("message", "edit", "regenerate")
    opened = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("opened"),
        F.max(F.when(starts, F.col("seq"))).alias("reset"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("redone"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("opened", "message").rowsBetween(Window.unboundedPreceding, -1)
    dropped = F.coalesce(F.max("redone").over(earlier) > F.col("opened"), F.lit(False))
    opened = opened.withColumn("dropped", dropped).where("not dropped").drop("dropped", "redone")
    pieces = events.select(F.col("conv_id").alias("c"), F.col("message").alias("m"), "seq", starts.alias("starts"), "text")
    own = opened["conv_id"].eqNullSafe(pieces["c"]) & opened["message"].eqNullSafe(pieces["m"])
    pieces = opened.join(pieces, own).where("reset is null or seq >= reset")
    ordered = F.array_sort(F.collect_list(F.struct("seq", (~F.col("starts")).alias("later"), "text")))
    text = F.array_join(F.transform(ordered, lambda piece: piece["text"]), "")
    return pieces.groupBy("conv_id", "opened", "message").agg(F.coalesce(F.first("role"), F.lit("")).alias("role"), text.alias("text"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def render(messages: DataFrame) -> DataFrame:
    """Add ``formatted``, and the characters of it that a model learns from: ``loss_start`` and ``loss_length``.

    A conversation's training text is its messages' ``formatted`` in order.
    Only texts of the assistant are learned; other messages have length 0.
    """
    head = F.concat(F.lit(HEAD), _escape(F.col("role")), F.lit(MIDDLE))
    text = _escape(F.col("text"))
    learned = F.when(F.col("role") == TRAINED_ROLE, F.length(text)).otherwise(0)
    return messages.select(
        "conv_id", "opened", "message", F.concat(head, text, F.lit(END)).alias("formatted"), F.length(head).alias("loss_start"), learned.alias("loss_length")
    )


def parse_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a rendered message."""
    role, text = _TURN.fullmatch(formatted).groups()
    return _ESCAPED.sub(r"\1", role), _ESCAPED.sub(r"\1", text)


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Read rendered messages back and fingerprint each conversation.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed
    per turn), ``loss_chars, loss_sha256`` (the unescaped text under the loss
    mask) and ``formatted_chars``. Messages stream through the hashes in order,
    so a conversation of any length takes constant memory.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> dict:
            return {"conv_id": current, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learned, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        types = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        current, n = None, 0
        for batch in batches:
            done = []
            for conv_id, formatted, start, length in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length")), strict=True):
                if n == 0 or conv_id != current:
                    if n:
                        done.append(row())
                    current, n, learned, chars, turns, loss = conv_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, text = parse_turn(formatted)
                masked = _ESCAPED.sub(r"\1", formatted[start : start + length])
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(masked.encode())
                n, learned, chars = n + 1, learned + len(masked), chars + len(formatted)
            yield pa.RecordBatch.from_pylist(done, types)
        if n:
            yield pa.RecordBatch.from_pylist([row()], types)

    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "opened", "message")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(digest, schema)
