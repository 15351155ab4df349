"""Ranges of similar size for reading a table with a skewed key in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.functions.values import column
from schemaward.sources.endpoints import Endpoint

#: Rank error of the quantile sketch, as one row in so many.
ACCURACY = 10_000


def balanced_bounds(rows: DataFrame, key: str, ranges: int) -> list[int]:
    """Greatest keys of about ``ranges`` ranges of similar size, in order.

    They come from a quantile sketch, which one pass over the keys builds and merges.  More
    quantiles are asked for than ranges, so that a range stays below twice the mean even where
    its greatest key is frequent.  A key that fills a range by itself appears as two or more
    quantiles and is cut off on both sides, which adds ranges, up to twice ``ranges``."""
    cuts = -(-ranges * 5 // 4)
    shares = F.array(*[F.lit(i / cuts) for i in range(1, cuts + 1)])
    found = rows.agg(F.percentile_approx(column(key), shares, ACCURACY)).first()[0] or []
    frequent = {value for value, after in zip(found, found[1:]) if value == after}
    return sorted({*found} | {value - 1 for value in frequent})


def range_of(key: str, bounds: list[int]) -> Column:
    """The number of the range that a key lies in; keys above the last bound have the last."""
    if len(bounds) < 2:
        return F.lit(0)
    middle = len(bounds) // 2
    lower, upper = range_of(key, bounds[:middle]), range_of(key, bounds[middle:])
    return F.when(column(key) <= F.lit(bounds[middle - 1]), lower).otherwise(upper + middle)


def read_balanced(spark: SparkSession, src: Endpoint, table: str, key: str, ranges: int = 32) -> DataFrame:
    """The whole table with ``_range``, the number of each row's range of the integer ``key``.

    A database is asked for one range per task, and for rows without a key in the first.  Files
    are scanned once, in Spark's own splits, whatever the ranges."""
    rows = src.read(spark, table)
    bounds = balanced_bounds(rows, key, ranges)
    if src.format == "jdbc" and len(bounds) > 1:
        edges = [f"{key} <= {bounds[0]} or {key} is null"]
        edges += [f"{key} > {low} and {key} <= {high}" for low, high in zip(bounds, bounds[1:-1])]
        edges.append(f"{key} > {bounds[-2]}")
        options = {k: str(v) for k, v in src.options}
        rows = spark.read.jdbc(options.pop("url", src.root), src.location(table), predicates=edges, properties=options)
    return rows.withColumn("_range", range_of(key, bounds))


def balanced_ranges(spark: SparkSession, src: Endpoint, table: str, key: str, ranges: int = 32) -> DataFrame:
    """``(lower, upper, rows)`` of every range that holds rows, as the table is read by them.

    Rows without a key have a range of their own, with null bounds."""
    read = read_balanced(spark, src, table, key, ranges)
    no_key = column(key).isNull()
    return (
        read.groupBy("_range", no_key.alias("no_key"))
        .agg(F.min(column(key)).alias("lower"), F.max(column(key)).alias("upper"), F.count(F.lit(1)).alias("rows"))
        .select("lower", "upper", "rows")
    )
