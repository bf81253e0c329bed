"""Chat transcripts as training text that parses back to the same turns.

A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Each
turn is rendered, parsed again and compared with its source; texts that do not
come back identical, because they hold control strings, are escaped until they
do. All functions build Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Turns that are put together first, so that long conversations are built in parts.
BLOCK_TURNS = 256


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, which breaks every control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    """One turn. Roles are URL-encoded, which leaves plain names as they are."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(f"{END}\n"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of formatted text: the grammar read back deterministically."""
    def turn(piece):
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece))
        return F.struct(F.url_decode(role).alias("role"),
                        unescape(F.substring_index(body, END, 1)).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_turn(role: Column, text: Column) -> Column:
    """A turn rendered as it is if it parses back to itself, else with its text escaped."""
    plain = render(role, text)
    same = parse(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.when(~F.contains(text, F.lit("<")) | same, plain).otherwise(render(role, escape(text)))


def format_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, formatted): every conversation as one text, turns in order.

    Null roles and texts count as empty. Turns with the same number, repeated
    rows included, all stay, ordered by role and text; turns without a number
    come first. Rows are put together in blocks of turns, then the blocks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(key, "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("formatted", format_turn(F.col("role"), F.col("text")))

    def together(frame, by, order):
        held = F.sort_array(F.collect_list(F.struct(*order, "formatted")))
        return frame.groupBy(*by).agg(F.array_join(F.transform(held, lambda r: r["formatted"]), "").alias("formatted"))

    blocks = together(rows.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS)), [key, "block"], ["turn"])
    return together(blocks, [key], ["block"])


def transcript_digests(formatted: DataFrame, key: str = "conv_id", learned: str = "assistant") -> DataFrame:
    """Counts and digests of what formatted conversations hold, read back from the text.

    The texts of ``learned`` turns are those a model is trained on.
    """
    read = formatted.withColumn("turns", parse(F.col("formatted")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == learned), lambda t: t["text"]), "")
    return read.select(key, F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
