"""Render preference data for training: one shared prompt, and a chosen and a rejected answer.

The two conversations of a pair usually begin with the same turns.  That common beginning is
rendered once, as the prompt, and what follows it as two completions in which only the
assistant's own words are trained on.

Very long conversations are handled in pieces of 1,000 turns, so no task ever holds a whole one.
Both sides are grouped by turn and text, which shows in one aggregate where they first differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Text before and after the words of a turn.
HEADER, FOOTER = ("<|im_start|>", "\n"), "<|im_end|>\n"
TRAINED_ROLE = "assistant"
#: Turn numbers that one row of the result covers.
PIECE = 1_000


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair: str = "conv_id") -> DataFrame:
    """The prompt and both completions of every pair that can be trained on.

    Both tables have the columns ``pair``, ``turn``, ``role`` and ``text``, one row per turn;
    others are ignored.  Returns ``pair_id``, ``piece``, ``prompt``, ``chosen``,
    ``chosen_trained``, ``rejected`` and ``rejected_trained``.  The ``trained`` columns list the
    ranges of characters (``start``, and ``end`` exclusive) that count for the loss.

    A pair has one row, with piece 0.  Only where turn numbers reach 1,000 does it go on in
    rows with higher pieces, whose texts follow those before; ranges count from the row's own text.

    The prompt ends before the first turn that differs in role or text or that one side lacks.
    Pairs without an assistant turn after the prompt on both sides are left out, equal
    conversations and pairs with one side among them; ``unusable_pairs`` lists them.  Repeated
    rows count once.  Several texts for one turn number are compared as a set and follow each
    other by role and text.  A null turn comes first in piece 0, a null role counts as user, a
    null text as empty, and rows without a pair take no part."""
    turns = _turns(chosen, rejected, pair)
    pieces = _splits(turns).where(_usable()).select("pair_id", "piece", "split")
    turn = F.struct("position", "role", "text", "in_chosen", "in_rejected")
    whole = (
        turns.join(pieces, ["pair_id", "piece"])
        .groupBy("pair_id", "piece")
        .agg(F.first("split").alias("split"), F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    shared = F.filter("turns", lambda t: t["position"] < F.col("split"))
    columns = [F.array_join(F.transform(shared, _rendered), "").alias("prompt")]
    for side in ("chosen", "rejected"):
        answer = F.filter("turns", lambda t: (t["position"] >= F.col("split")) & t[f"in_{side}"])
        columns += [
            F.array_join(F.transform(answer, _rendered), "").alias(side),
            _trained(answer).alias(f"{side}_trained"),
        ]
    return whole.select("pair_id", "piece", *columns)


def unusable_pairs(chosen: DataFrame, rejected: DataFrame, pair: str = "conv_id") -> DataFrame:
    """``pair_id`` of the pairs that ``format_preferences`` leaves out."""
    return _splits(_turns(chosen, rejected, pair)).where(~_usable()).select("pair_id").distinct()


def _turns(chosen: DataFrame, rejected: DataFrame, pair: str) -> DataFrame:
    """Each different turn of a pair once, with the sides that have it."""
    columns = [
        F.col(pair).alias("pair_id"),
        F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(0)).alias("piece"),
        "turn",
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ]
    both = chosen.select(*columns, F.lit(True).alias("is_chosen")).union(
        rejected.select(*columns, F.lit(False).alias("is_chosen"))
    )
    return (
        both.where("pair_id is not null")
        .groupBy("pair_id", "piece", "turn", "role", "text")
        .agg(F.bool_or("is_chosen").alias("in_chosen"), F.bool_or(~F.col("is_chosen")).alias("in_rejected"))
        .withColumn("position", F.struct("piece", F.col("turn").isNotNull().alias("numbered"), "turn"))
    )


def _splits(turns: DataFrame) -> DataFrame:
    """Per piece of a pair: where the pair's sides part, and the last assistant turn of each."""
    answer = F.col("role") == TRAINED_ROLE
    found = turns.groupBy("pair_id", "piece").agg(
        F.min(F.when(~(F.col("in_chosen") & F.col("in_rejected")), F.col("position"))).alias("split"),
        F.max(F.when(answer & F.col("in_chosen"), F.col("position"))).alias("last_chosen"),
        F.max(F.when(answer & F.col("in_rejected"), F.col("position"))).alias("last_rejected"),
    )
    of_pair = Window.partitionBy("pair_id")
    return found.select(
        "pair_id",
        "piece",
        F.min("split").over(of_pair).alias("split"),
        F.max("last_chosen").over(of_pair).alias("last_chosen"),
        F.max("last_rejected").over(of_pair).alias("last_rejected"),
    )


def _usable() -> Column:
    both = F.least("last_chosen", "last_rejected") >= F.col("split")
    return F.col("last_chosen").isNotNull() & F.col("last_rejected").isNotNull() & F.coalesce(both, F.lit(False))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(HEADER[0]), turn["role"], F.lit(HEADER[1]), turn["text"], F.lit(FOOTER))


def _trained(turns: Column) -> Column:
    """Ranges of the joined turns that hold the assistant's words and the mark that ends them."""
    nothing = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    start = F.struct(F.lit(0).cast("long").alias("length"), F.coalesce(nothing, F.array()).alias("ranges"))

    def add(done: Column, turn: Column) -> Column:
        first = done["length"] + F.length(turn["role"]) + sum(map(len, HEADER))
        last = first + F.length(turn["text"]) + len(FOOTER.rstrip())
        grown = F.concat(done["ranges"], F.array(F.struct(first.alias("start"), last.alias("end"))))
        return F.struct(
            (done["length"] + F.length(_rendered(turn))).alias("length"),
            F.when(turn["role"] == TRAINED_ROLE, grown).otherwise(done["ranges"]).alias("ranges"),
        )

    return F.aggregate(turns, start, add, lambda done: done["ranges"])
