"""Chat logs: drop snapshots of conversations that went on, then render the rest.

Chat services log a conversation again each time it grows, so a log holds many beginnings of the
same conversation.  A rolling hash names every beginning of every conversation.  A
conversation whose whole hash is a proper beginning of another one is a snapshot and goes; of equal
conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` and a 128-bit hash (``h1``, ``h2``) of all turns up to that position.

    ``whole`` marks a conversation's last turn, whose hash covers all of it.  Each turn is hashed with its position, and the hashes are combined from the first turn on.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "digest")
    narrow = turns.select("conv_id", "turn", "role", F.sha2("text", 256).alias("digest")).distinct()
    numbered = narrow.withColumn("position", F.row_number().over(order))
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbered.select(
        "conv_id",
        "position",
        F.bit_xor(F.xxhash64("position", "role", "digest")).over(rolling).alias("h1"),
        F.bit_xor(F.xxhash64("digest", "role", "position")).over(rolling).alias("h2"),
        F.lead("position").over(order).isNull().alias("whole"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of every conversation that no other one continues or, with a smaller id, repeats."""
    prefixes = prefix_hashes(turns)
    beginnings = prefixes.where(~F.col("whole")).select("position", "h1", "h2").distinct()
    whole = prefixes.where("whole").groupBy("position", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    return whole.join(beginnings, ["position", "h1", "h2"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame, turn_start: str = "<|im_start|>", turn_end: str = "<|im_end|>") -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns`` and ``text``, its turns as one training text.

    A turn is rendered as start mark, role, new line, text, end mark and new line.  ``turns`` has
    ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are ordered by
    ``turn`` (null first), then role and text; a turn logged twice counts once.  A null
    role reads ``unknown``, a null text is empty.  Rows without ``conv_id`` belong to no conversation
    and are left out.  An empty table gives an empty result.

    Marks inside a role or text get a blank after their first character, so nobody can forge a turn.
    """

    def unmarked(c: str, missing: str) -> Column:
        said = F.coalesce(c, F.lit(missing))
        for mark in (turn_start, turn_end):
            said = F.replace(said, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return said.alias(c)

    turns = turns.where("conv_id is not null").select("conv_id", "turn", unmarked("role", "unknown"), unmarked("text", ""))
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    rendered = F.concat(F.lit(turn_start), "role", F.lit("\n"), "text", F.lit(f"{turn_end}\n"))
    said = F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), "role", F.sha2("text", 256).alias("digest"), rendered.alias("rendered"))))
    return (
        kept.groupBy("conv_id")
        .agg(said.alias("said"))
        .select("conv_id", F.size("said").cast("long").alias("n_turns"), F.array_join("said.rendered", "").alias("text"))
    )
