"""Find the columns of a copy after they were renamed or moved, by the values they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.functions.values import column, render_strict, round_timestamps

RESULT = "column_name string, copy_column string, overlap double"


def match_renamed_columns(spark: SparkSession, source: DataFrame, target: DataFrame, tie: str = "up") -> DataFrame:
    """``(column_name, copy_column, overlap)``: which target column holds each source column.

    The overlap of two columns of one type is the part of their values that they share: the
    sum over all values of the smaller of both relative frequencies, NULLs aside. Each target
    column is matched at most once, so that the overlaps add up to the most possible; columns
    that share nothing stay without a match. Timestamps are first rounded to whole seconds.

    Frequencies are exact, since a sample would miss small overlaps. Only one number per pair
    of columns comes to the driver, where the columns are assigned."""
    shared = column_overlaps(round_timestamps(source, tie), round_timestamps(target, tie)).collect()
    weights = [[0.0] * len(target.columns) for _ in source.columns]
    for row in shared:
        weights[row.source_column][row.target_column] = row.overlap
    matches = []
    for i, j in enumerate(best_assignment(weights)):
        found = j is not None and weights[i][j] > 0
        matches.append((source.columns[i], target.columns[j] if found else None, weights[i][j] if found else None))
    return spark.createDataFrame(matches, RESULT)


def column_overlaps(source: DataFrame, target: DataFrame) -> DataFrame:
    """``(source_column, target_column, overlap)`` by position, for all pairs that share a value."""
    sides = [_frequencies(source, "source"), _frequencies(target, "target")]
    shared = sides[0].join(sides[1], ["type", "digest"])
    pairs = shared.groupBy("source_column", "target_column", "source_rows", "target_rows")
    # Whole numbers add up to the same sum in any order.
    smaller = F.least(F.col("source_n") * F.col("target_rows"), F.col("target_n") * F.col("source_rows"))
    total = F.sum(smaller.cast("decimal(38,0)")).cast("double")
    overlap = total / F.col("source_rows").cast("double") / F.col("target_rows").cast("double")
    return pairs.agg(overlap.alias("overlap")).select("source_column", "target_column", "overlap")


def _frequencies(df: DataFrame, side: str) -> DataFrame:
    """Rows per value of every column, and per column; a value travels as its digest."""
    cells = [
        F.struct(
            F.lit(i).alias(f"{side}_column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.unhex(F.md5(render_strict(column(f.name), f.dataType).cast("binary"))).alias("digest"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    values = df.select(F.inline(F.array(*cells))).where("digest is not null")
    counts = values.groupBy(f"{side}_column", "type", "digest").agg(F.count(F.lit(1)).cast("decimal(19,0)").alias(f"{side}_n"))
    filled = df.agg(*[F.count(column(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    totals = filled.select(
        F.posexplode(F.array(*[F.col(c) for c in filled.columns])).alias(f"{side}_column", "rows")
    ).select(f"{side}_column", F.col("rows").cast("decimal(19,0)").alias(f"{side}_rows"))
    return counts.join(F.broadcast(totals), f"{side}_column")


def best_assignment(weights: list[list[float]]) -> list[int | None]:
    """For each row its column, each used once at most, with the greatest total weight.

    Rows join one by one; each is placed along the chain of moves that gains most, found by
    relaxing the gains until none grows."""
    width = len(weights[0]) if weights else 0
    row_of: dict[int, int] = {}
    for new in range(len(weights)):
        # The best gain at which each column can be freed, and the row that would take it.
        gain = {j: (weights[new][j], new) for j in range(width)}
        changed = True
        while changed:
            changed = False
            for j, holder in row_of.items():
                for k in range(width):
                    moved = gain[j][0] - weights[holder][j] + weights[holder][k]
                    if k != j and moved > gain[k][0] + 1e-12:
                        gain[k], changed = (moved, holder), True
        ends = {j: gain[j][0] - (weights[row_of[j]][j] if j in row_of else 0.0) for j in range(width)}
        if not ends or max(ends.values()) <= 0:
            continue
        column_of = {row: j for j, row in row_of.items()}
        j = max(ends, key=ends.get)
        while True:
            row = gain[j][1]
            row_of[j] = row
            if row == new:
                break
            j = column_of[row]
    column_of = {row: j for j, row in row_of.items()}
    return [column_of.get(i) for i in range(len(weights))]
