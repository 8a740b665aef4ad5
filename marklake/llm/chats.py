"""Formats logged conversations for training, without the snapshots of longer ones.

A chat that is logged again after every turn leaves a row set for each snapshot.
A rolling hash over the turns names every prefix of every conversation; one whose
whole hash is a shorter prefix of another conversation is a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN = "<|im_start|>{}\n{}<|im_end|>\n"
MARKERS = r"<\|im_(start|end)\|>"
#: What could become a marker once another one inside it is dropped.
MARKER_START = r"<\|(?=im_)"


def _rolling(seed: int, turns: Window):
    """Hash of the turns so far: an order-bound sum, kept in two halves that cannot overflow."""
    term = F.xxhash64(F.lit(seed), "nth", "content")
    low, high = F.sum(term.bitwiseAND(0xFFFFFFFF)).over(turns), F.sum(F.shiftrightunsigned(term, 32)).over(turns)
    return F.xxhash64(F.lit(seed), "nth", low, high)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids and ``n_turns`` of conversations that are no beginning of another one.

    Of equal conversations the one with the smallest id stays.  Repeated rows
    count once, a null role or text as empty, and rows without an id not at all.
    """
    content = F.xxhash64(F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")))
    order = Window.partitionBy("conv_id").orderBy("turn", "content")
    marks = (turns.where("conv_id is not null").select("conv_id", "turn", content.alias("content")).distinct()
             .withColumn("nth", F.row_number().over(order)))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    prefixes = marks.select("conv_id", "nth", _rolling(1, so_far).alias("a"), _rolling(2, so_far).alias("b"),
                            F.lead("nth").over(order).isNull().alias("whole"))
    whole = prefixes.where("whole").groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.max("nth").alias("n_turns"))
    return whole.join(prefixes.where("not whole").select("a", "b").distinct(), ["a", "b"], "left_anti").drop("a", "b")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns`` and its ``text`` with turn markers.

    Marker strings inside a role or text are dropped, and what is left of nested ones is
    broken up, so that no text can forge a turn.  Turns are read whole, however long;
    an empty table gives no rows, and other columns are not read.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, F.lit("\n"), text).alias("content"), role.alias("role"), text.alias("text"))
    kept = maximal_conversations(turns)
    clean = lambda c: F.regexp_replace(F.regexp_replace(c, MARKERS, ""), MARKER_START, "< |")
    shown = lambda t: F.format_string(TURN.replace("{}", "%s"), clean(t["role"]), clean(t["text"]))
    return (turns.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(F.collect_set(turn).alias("turns"))
            .select("conv_id", F.col("n_turns").cast("long"), F.array_join(F.transform(F.sort_array("turns"), shown), "").alias("text")))
