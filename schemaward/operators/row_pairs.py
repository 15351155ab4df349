"""Pair changed rows with their copies in tables where no column identifies a row.

Two rows that differ in at most two columns agree in all others, so they meet in a block of
rows that agree in such a set of columns. Blocks are never expanded into pairs of rows. All
pairs that no better one can prevent are taken at once, round after round, which gives the same
result as taking them one by one from the best down."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemaward.functions.values import column, render_strict, round_timestamps
from schemaward.session import materialize, write_intermediate

RESULT = ["kind", "row_id", "columns", "source_values", "target_values"]
BLOCK = ["x", "y"]


def pair_changed_rows(source: DataFrame, target: DataFrame, tie: str = "down", most: int = 2) -> DataFrame:
    """``(kind, row_id, columns, source_values, target_values)`` for all rows that differ.

    Equal rows cancel one for one, timestamps rounded to whole seconds. Of the others, one row
    of each side can pair if at most ``most`` columns differ. Pairs with fewer differing columns
    come first, then those with the lesser source row, then with the lesser target row (column
    by column, NULL first). A pair is a ``changed`` row with the differing columns and both
    sides' values as text; rows without a partner are ``source_only`` or ``target_only``. The
    row id is the first column's value, of the source for a pair.

    Columns of the target are found by name. Only rows that differ are compared, by 128-bit
    hashes of their values."""
    rows = write_intermediate(_differing_rows(source, target, tie))
    kinds = dict(zip([c for c in rows.columns if c.startswith("c")], round_timestamps(source, tie).schema.fields))
    pairs = []
    for differing in range(1, min(most, len(kinds)) + 1):
        left = _without_used(rows, pairs)
        blocks = F.inline(F.array(*_blocks(list(kinds), differing)))
        pairs += _pair_within_blocks(left.select("id", "in_source", blocks))
    left = _without_used(rows, pairs)
    texts = F.struct(*[render_strict(c, f.dataType).alias(c) for c, f in kinds.items()])
    nothing = F.lit(None).cast("array<string>")
    alone = left.select(
        F.when(F.col("in_source"), "source_only").otherwise("target_only"), texts["c0"], nothing, nothing, nothing
    ).toDF(*RESULT)
    if not pairs:
        return alone
    sides = [rows.select(F.col("id").alias(side), texts.alias(f"{side}_row")) for side in ("source", "target")]
    joined = reduce(DataFrame.union, pairs).join(sides[0], "source").join(sides[1], "target")
    old, new = F.col("source_row"), F.col("target_row")
    cells = F.array(*[F.struct(F.lit(f.name).alias("name"), old[c].alias("old"), new[c].alias("new")) for c, f in kinds.items()])
    changed = joined.withColumn("cells", F.filter(cells, lambda c: ~c["old"].eqNullSafe(c["new"])))
    return alone.union(changed.select(F.lit("changed"), old["c0"], "cells.name", "cells.old", "cells.new"))


def _differing_rows(source: DataFrame, target: DataFrame, tie: str) -> DataFrame:
    """Rows left after equal ones cancel, with columns c0, c1, ... and ids in the order of rows."""
    names = [f"c{i}" for i in range(len(source.columns))]
    sides = [
        round_timestamps(df.select(*map(column, source.columns)), tie).toDF(*names).withColumn("side", F.lit(side))
        for df, side in ((source, 1), (target, -1))
    ]
    surplus = sides[0].union(sides[1]).groupBy(*names).agg(F.sum("side").alias("surplus")).where("surplus != 0")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("surplus"))).alias("copy")
    rows = surplus.select(*names, (F.col("surplus") > 0).alias("in_source"), copies)
    order = [*names, "copy"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.drop("copy").withColumn("id", F.monotonically_increasing_id())


def _blocks(names: list[str], differing: int) -> list[Column]:
    """For each choice of ``differing`` columns, a hash of the values in all others."""
    hashes = {
        "x": [F.xxhash64(F.lit(i), F.col(c)) for i, c in enumerate(names)],
        "y": [F.xxhash64(F.col(c), F.lit(-1 - i)) for i, c in enumerate(names)],
    }
    return [
        F.struct(*[
            reduce(Column.bitwiseXOR, [h for i, h in enumerate(parts) if i not in left_out], F.lit(0).cast("long")).alias(k)
            for k, parts in hashes.items()
        ])
        for left_out in combinations(range(len(names)), differing)
    ]


def _without_used(rows: DataFrame, pairs: list[DataFrame]) -> DataFrame:
    for pair in pairs:
        rows = rows.join(pair.select(F.explode(F.array("source", "target")).alias("id")), "id", "left_anti")
    return rows


def _pair_within_blocks(members: DataFrame) -> list[DataFrame]:
    """Pairs ``(source, target)`` of ids, taken in the order of source and target.

    Each round takes two kinds of pairs: those in which each row is the other's least partner,
    and, from the top of each block, rows of equal rank as long as they have no other block."""
    pairs = []
    while True:
        least = [F.min(F.when(F.col("in_source") == side, F.col("id"))).alias(name) for side, name in ((True, "s"), (False, "t"))]
        blocks = members.groupBy(*BLOCK).agg(*least).where("s is not null and t is not null")
        members = materialize(members.join(blocks, BLOCK))
        if members.isEmpty():
            return pairs
        partner = F.when(F.col("in_source"), F.col("t")).otherwise(F.col("s"))
        rows = members.groupBy("id", "in_source").agg(F.min(partner).alias("partner"), F.count(F.lit(1)).alias("blocks"))
        wanted = rows.where("in_source").select(F.col("id").alias("source"), F.col("partner").alias("target"))
        wanting = rows.where("not in_source").select(F.col("partner").alias("source"), F.col("id").alias("target"))
        mutual = wanted.join(wanting, ["source", "target"])
        taken = materialize(mutual.union(_equal_ranks(members, rows.select("id", "blocks"))).distinct())
        pairs.append(taken)
        members = _without_used(members.drop("s", "t"), [taken])


def _equal_ranks(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs of equal rank in their block, above the first row that has another block too."""
    # An id's upper bits number the sorted part that it came from, so a block of any size is
    # ranked part by part.
    part = F.shiftright("id", 33).alias("part")
    keys = [*BLOCK, "in_source"]
    placed = members.select("id", *keys, part).join(rows, "id")
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("n"))
    starts = parts.select(*keys, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*keys, "part").orderBy("id"))
    ranked = placed.withColumn("within", within).join(starts, [*keys, "part"]).withColumn("rank", F.col("start") + F.col("within"))
    shared = ranked.where("blocks > 1").groupBy(*BLOCK).agg(F.min("rank").alias("end"))
    free = ranked.join(shared, BLOCK, "left").where("end is null or rank < end")
    sides = [free.where(F.col("in_source") == side).select(*BLOCK, "rank", F.col("id").alias(name)) for side, name in ((True, "source"), (False, "target"))]
    return sides[0].join(sides[1], [*BLOCK, "rank"]).select("source", "target")
