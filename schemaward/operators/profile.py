"""Column profiles and cheap pre-checks.

Per-column counts that need no grouping by value (NULLs, exact halves, the text
``null``) are computed for all columns of a table in a single aggregate, one
pass over the data.  Summaries that do need the values reuse the histogram plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemaward.functions.values import (
    column,
    FLOAT_TYPES,
    TIMESTAMP_TYPES,
    microsecond_fraction,
    normalize_float,
    render_strict,
)
from schemaward.operators.histograms import table_histograms


def _stack(agg_row: DataFrame, table: str, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<field>_<i>`` columns into one row per column."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, n in enumerate(names)
    ]
    exploded = agg_row.select(F.explode(F.array(*structs)).alias("r"))
    return exploded.select(F.lit(table).alias("table_name"), "r.*")


def _union(parts: list[DataFrame], schema: str) -> DataFrame:
    """All parts together, or an empty table where no column has the type asked about."""
    return reduce(DataFrame.unionByName, parts or [SparkSession.active().createDataFrame([], schema)])


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, rows)``: NULLs per column, one pass over the table."""
    names = df.columns
    agg = df.agg(*[F.count_if(column(c).isNull()).alias(f"rows_{i}") for i, c in enumerate(names)])
    return _stack(agg, "", names, ["rows"]).select("column_name", "rows")


def half_second_timestamps(tables: dict) -> DataFrame:
    """Per timestamp column: non-NULL values and values exactly on half a second."""
    parts = []
    for name, df in tables.items():
        ts = [f.name for f in df.schema.fields if isinstance(f.dataType, TIMESTAMP_TYPES)]
        if not ts:
            continue
        exprs = []
        for i, c in enumerate(ts):
            exprs.append(F.count(column(c)).alias(f"rows_{i}"))
            exprs.append(F.count_if(microsecond_fraction(c) == 500_000).alias(f"halves_{i}"))
        parts.append(_stack(df.agg(*exprs), name, ts, ["rows", "halves"]))
    return _union(parts, "table_name string, column_name string, rows long, halves long")


def null_text_collisions(tables: dict) -> DataFrame:
    """Per string column: NULLs and values that are exactly the text ``null``.

    Where both are above 0 the legacy text form merges two groups."""
    parts = []
    for name, df in tables.items():
        strs = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not strs:
            continue
        exprs = []
        for i, c in enumerate(strs):
            exprs.append(F.count_if(column(c).isNull()).alias(f"nulls_{i}"))
            exprs.append(F.count_if(column(c) == F.lit("null")).alias(f"null_texts_{i}"))
        parts.append(_stack(df.agg(*exprs), name, strs, ["nulls", "null_texts"]))
    return _union(parts, "table_name string, column_name string, nulls long, null_texts long")


def compare_row_counts(source: dict, target: dict) -> DataFrame:
    """Row counts of each source table beside its copy (NULL without a copy).

    Both counts of a pair come from one aggregate over the two sides unioned."""
    parts = []
    for name, df in source.items():
        s = df.select(F.lit(1).alias("_s"), F.lit(0).alias("_t"))
        if target.get(name) is not None:
            s = s.unionByName(target[name].select(F.lit(0).alias("_s"), F.lit(1).alias("_t")))
            t_rows = F.sum("_t")
        else:
            t_rows = F.lit(None).cast("long")
        row = s.agg(F.coalesce(F.sum("_s"), F.lit(0)).alias("source_rows"), t_rows.alias("target_rows"))
        if target.get(name) is not None:
            row = row.withColumn("target_rows", F.coalesce("target_rows", F.lit(0)))
        parts.append(
            row.select(
                F.lit(name).alias("table_name"),
                F.col("source_rows").cast("long"),
                F.col("target_rows").cast("long"),
                (F.col("source_rows") - F.col("target_rows")).cast("long").alias("difference"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def column_profile_summary(spark: SparkSession, tables: dict) -> DataFrame:
    """Per table and column: rows, NULLs, distinct non-NULL values and the most
    frequent non-NULL value (ties to the least text) with its count.

    Built on the histogram plan, then one aggregate without keys over each column's
    distinct values: grouping all columns together by name would sort the values first.
    """
    schema = "table_name string, column_name string, rows long, nulls long, distinct long, top_value string, top_count long"
    parts = [_column_summary(df, name, c) for name, df in tables.items() for c in df.columns]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _column_summary(df: DataFrame, table: str, name: str) -> DataFrame:
    non_null = F.col("value").isNotNull()
    summary = table_histograms(df, "strict", [name]).agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(~non_null, F.col("count"))).alias("nulls"),
        F.count_if(non_null).alias("distinct"),
        F.min_by(
            F.struct(F.col("value"), F.col("count")),
            F.when(non_null, F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))),
        ).alias("_top"),
    )
    # A column of an empty table has no histogram rows and reports 0.
    return summary.select(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("column_name"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct")],
        F.col("_top.value").alias("top_value"),
        F.col("_top.count").cast("long").alias("top_count"),
    )


# Lengths up to this many bytes are bucketed exactly; longer ones in geometric
# buckets whose bounds differ by at most this ratio.
_EXACT_LENGTHS = 64
_BUCKET_RATIO = 1.04


def _length_bucket(length: F.Column) -> F.Column:
    geometric = F.floor(F.log(_BUCKET_RATIO, length.cast("double"))).cast("long") + F.lit(10_000)
    return F.when(length <= _EXACT_LENGTHS, length.cast("long")).otherwise(geometric)


def approx_column_sizes(tables: dict, rsd: float = 0.01) -> DataFrame:
    """Per column: exact rows, approximate distinct non-NULL values and approximate
    total UTF-8 size of the distinct values' strict text.

    No exact distinct aggregate is run.  Cells are bucketed by text length (exact
    up to 64 bytes, within 4% above) and one aggregate per (column, bucket) counts
    cells, estimates distinct values with HyperLogLog and averages the length.
    A value has one length, so buckets hold disjoint values: a column's distinct
    count is the sum over its buckets and its size the sum of distinct values
    times mean length.  One scan, one shuffle of a few rows per column and bucket.
    """
    parts = []
    for name, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        cells = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            render_strict(
                                normalize_float(F.col(c), types[c]) if isinstance(types[c], FLOAT_TYPES) else F.col(c),
                                types[c],
                            ).alias("text"),
                        )
                        for c in df.columns
                    ]
                )
            ).alias("cell")
        ).select("cell.column_name", "cell.text", F.octet_length("cell.text").alias("len"))
        # NULL cells get bucket -1: they count as rows, not as values.
        bucket = F.when(F.col("text").isNull(), F.lit(-1).cast("long")).otherwise(_length_bucket(F.col("len")))
        per_bucket = cells.groupBy("column_name", bucket.alias("bucket")).agg(
            F.count(F.lit(1)).alias("n"),
            F.approx_count_distinct("text", rsd).alias("d"),
            F.avg("len").alias("mean_len"),
        )
        per_column = per_bucket.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum("d").alias("approx_distinct"),
            F.round(F.sum(F.coalesce(F.col("d") * F.col("mean_len"), F.lit(0)))).cast("long").alias("approx_bytes"),
        )
        # One row per column of the schema, so columns of empty tables report 0.
        cols = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        parts.append(
            cols.join(per_column, "column_name", "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"),
                F.coalesce("approx_bytes", F.lit(0)).cast("long").alias("approx_bytes"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
