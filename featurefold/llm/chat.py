"""Chat formatting: turns to one templated text per conversation, and back.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Each turn is rendered as it is, parsed again
and compared with its source; where the two differ, the turn's content is
escaped, which always parses back to the source.

The escape puts a backslash into every ``<|`` (``<\\|``), and one more into
content that already looks escaped, so no control string can occur inside a
text. A line feed in a role becomes ``<|lf|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ROLE_LF = "<|lf|>"
TURNS_PER_CHUNK = 256


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; ``unescape`` gives the original back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), unescaped."""
    after_start = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part, i: i > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2)
        return F.struct(
            unescape(F.replace(role, F.lit(ROLE_LF), F.lit("\n"))).alias("role"),
            unescape(F.substring_index(body, END, 1)).alias("text"))

    return F.transform(after_start, turn)


def _render(role: Column, text: Column) -> tuple[Column, Column]:
    """The header and the whole rendered turn."""
    header = F.concat(F.lit(START), role, F.lit("\n"))
    return header, F.concat(header, text, F.lit(END + "\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation, with its loss mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    NULL role or text counts as empty, NULL turn numbers come first, equal turn
    numbers are ordered by role and text, and repeated rows are repeated turns.
    Rows with a NULL conv_id form one conversation.

    Returns conv_id, ``formatted``, and ``segments``: the same text cut into
    (text, loss) pieces, where loss marks what the assistant said. Turns are
    rendered one by one; long conversations are joined in chunks of turns
    before their chunks are joined.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    _, plain = _render(role, text)
    same = parse_chat(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        same.alias("same"))
    safe_role = F.when(F.col("same"), F.col("role")).otherwise(
        F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_LF)))
    safe_text = F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text")))
    header, whole = _render(safe_role, safe_text)
    piece = lambda part, loss: F.struct(part.alias("text"), F.lit(loss).alias("loss"))
    segments = F.when(F.col("role") == "assistant",
                      F.array(piece(header, False), piece(safe_text, True),
                              piece(F.lit(END + "\n"), False))
                      ).otherwise(F.array(piece(whole, False)))
    chunk = F.floor(F.col("turn") / TURNS_PER_CHUNK)
    rendered = rows.select("conv_id", chunk.alias("chunk"),
                           F.struct("turn", "role", "text", segments.alias("segments")).alias("t"))
    chunks = (rendered.groupBy("conv_id", "chunk")
              .agg(F.array_sort(F.collect_list("t")).alias("ts"))
              .select("conv_id", F.struct("chunk", F.flatten("ts.segments").alias("segments"))
                      .alias("c")))
    return (chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list("c")).alias("cs"))
            .select("conv_id", F.flatten("cs.segments").alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and reads turns and trained text back from the output.

    Returns per conversation: conv_id, n_turns, turns_sha256 (role, line feed,
    text, line feed per turn), loss_chars, loss_sha256 (the text under the loss
    mask) and formatted_chars.
    """
    read = format_chats(turns).select(
        "conv_id", F.length("formatted").alias("formatted_chars"),
        parse_chat(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                 lambda s: unescape(s["text"])), "").alias("loss"))
    listing = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listing, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
