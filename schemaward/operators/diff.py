"""Comparing tables as multisets of rows.

Each row gets a fingerprint (see ``functions.fingerprint``).  Both sides are
unioned with a side marker and aggregated once by fingerprint: the counts per
side come out of a single shuffle with map-side partial aggregation, so a value
repeated billions of times costs one row per map task.  Nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.functions.fingerprint import (
    compared_columns,
    digest_hex,
    fingerprint_frame,
    payload_frame,
)
from schemaward.functions.values import column

FINDING_SCHEMA = "table_name string, kind string, row_id string, surplus long"


def _fingerprinted(df: DataFrame, mode: str, tie: str, columns=None) -> DataFrame:
    first = df.columns[0]
    return fingerprint_frame(df, mode, tie, columns, keep=[column(first).alias("_id")])


def fingerprint_index(df: DataFrame, mode: str = "strict", tie: str = "down") -> DataFrame:
    """One row per distinct fingerprint: ``n`` rows have it, ``row_id`` is the
    greatest first-column value among them (compared as typed values, then written)."""
    fp = _fingerprinted(df, mode, tie)
    out = fp.groupBy("_fp").agg(F.max("_id").cast("string").alias("row_id"), F.count(F.lit(1)).alias("n"))
    fp_text = digest_hex(F.col("_fp")) if mode == "strict" else F.col("_fp")
    return out.select(fp_text.alias("fingerprint"), "row_id", "n")


def side_counts(source: DataFrame, target: DataFrame, mode: str = "strict", tie: str = "down", columns=None) -> DataFrame:
    """Per fingerprint: rows on each side and the greatest row id on each side.

    ``columns`` fixes the compared columns by name (both sides must have them);
    by default the mode's columns of the source, looked up by name in the target.
    """
    cols = columns if columns is not None else compared_columns(source, mode)
    if mode == "strict":
        target = target.select(*map(column, source.columns))
    s = _fingerprinted(source, mode, tie, cols).select("_fp", F.col("_id").alias("_source_id"), F.lit(1).alias("_side"))
    t = _fingerprinted(target, mode, tie, cols if mode == "strict" else None).select(
        "_fp", F.col("_id").alias("_target_id"), F.lit(2).alias("_side")
    )
    is_s = F.col("_side") == 1
    is_t = F.col("_side") == 2
    return s.unionByName(t, allowMissingColumns=True).groupBy("_fp").agg(
        F.count_if(is_s).alias("n_source"),
        F.count_if(is_t).alias("n_target"),
        F.max("_source_id").cast("string").alias("source_row_id"),
        F.max("_target_id").cast("string").alias("target_row_id"),
    )


def _fp_text(mode: str) -> F.Column:
    return digest_hex(F.col("_fp")) if mode == "strict" else F.col("_fp").cast("string")


def diff_source_only(source: DataFrame, target: DataFrame, mode: str = "strict", tie: str = "down") -> DataFrame:
    """Fingerprints with more source rows than target rows, and by how many."""
    c = side_counts(source, target, mode, tie)
    return c.where(F.col("n_source") > F.col("n_target")).select(
        _fp_text(mode).alias("fingerprint"),
        F.col("source_row_id").alias("row_id"),
        (F.col("n_source") - F.col("n_target")).alias("surplus"),
    )


def diff_target_only(source: DataFrame, target: DataFrame, mode: str = "strict", tie: str = "down") -> DataFrame:
    """Fingerprints with more target rows than source rows, and by how many."""
    c = side_counts(source, target, mode, tie)
    return c.where(F.col("n_target") > F.col("n_source")).select(
        _fp_text(mode).alias("fingerprint"),
        F.col("target_row_id").alias("row_id"),
        (F.col("n_target") - F.col("n_source")).alias("surplus"),
    )


def row_findings(table: str, source: DataFrame, target: DataFrame, mode: str = "strict", tie: str = "down") -> DataFrame:
    """``source_only`` and ``target_only`` findings of one table pair, from one
    aggregate.  A changed row gives one finding on each side."""
    c = side_counts(source, target, mode, tie)
    diff = c.where(F.col("n_source") != F.col("n_target"))
    src_more = F.col("n_source") > F.col("n_target")
    return diff.select(
        F.lit(table).alias("table_name"),
        F.when(src_more, F.lit("source_only")).otherwise(F.lit("target_only")).alias("kind"),
        F.when(src_more, F.col("source_row_id")).otherwise(F.col("target_row_id")).alias("row_id"),
        F.abs(F.col("n_source") - F.col("n_target")).cast("long").alias("surplus"),
    )


def diff_changed_rows(source: DataFrame, target: DataFrame, tie: str = "down") -> DataFrame:
    """Per row id whose rows differ: ``source_only``, ``target_only``, ``changed``
    (one row on each side; ``columns`` names the differing columns in table order)
    or ``ambiguous``.

    Two aggregations and no join.  The first groups by (row id, fingerprint): equal
    rows have equal texts, so one copy of each column's text is kept per group.
    The second groups by row id and compares the multisets; for an id with exactly
    one row per side it also holds that row's texts from each side.  Both are
    partial on the map side, and the first is keyed by fingerprint too, so a row
    id carried by a third of all rows is still spread over many tasks.
    """
    first = source.columns[0]
    cols = source.columns
    target = target.select(*map(column, cols))
    texts = [f"_t{i}" for i in range(len(cols))]

    def side(df: DataFrame, tag: int) -> DataFrame:
        f = fingerprint_frame(df, "strict", tie, keep=[column(first).alias("_id")], keep_texts=True)
        return f.withColumn("_side", F.lit(tag))

    pairs = side(source, 1).unionByName(side(target, 2)).groupBy("_id", "_fp").agg(
        F.count_if(F.col("_side") == 1).alias("n_s"),
        F.count_if(F.col("_side") == 2).alias("n_t"),
        *[F.max(t).alias(t) for t in texts],
    )
    on_s = F.col("n_s") > 0
    on_t = F.col("n_t") > 0
    per_id = pairs.groupBy("_id").agg(
        F.sum("n_s").alias("rows_s"),
        F.sum("n_t").alias("rows_t"),
        F.count_if(F.col("n_s") != F.col("n_t")).alias("differing"),
        *[F.max(F.when(on_s, F.col(t))).alias(f"s{t}") for t in texts],
        *[F.max(F.when(on_t, F.col(t))).alias(f"t{t}") for t in texts],
    ).where(F.col("differing") > 0)
    kind = (
        F.when(F.col("rows_t") == 0, F.lit("source_only"))
        .when(F.col("rows_s") == 0, F.lit("target_only"))
        .when((F.col("rows_s") == 1) & (F.col("rows_t") == 1), F.lit("changed"))
        .otherwise(F.lit("ambiguous"))
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"s{t}").eqNullSafe(F.col(f"t{t}")), F.lit(c)) for t, c in zip(texts, cols)])
    )
    return per_id.select(
        F.col("_id").cast("string").alias("row_id"),
        kind.alias("kind"),
        F.when(kind == "changed", differing).alias("columns"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole rows stored more than once, with ``copies``: equality on every column,
    NULL equal to NULL, timestamps to the microsecond."""
    return df.groupBy(*map(column, df.columns)).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def repeated_row_ids(tables: dict) -> DataFrame:
    """First-column values carried by two or more rows, per table."""
    parts = [
        df.groupBy(column(df.columns[0]).alias("_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(name).alias("table_name"), F.col("_id").cast("string").alias("row_id"), "n")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_checksum(spark: SparkSession, tables: dict, tie: str = "down") -> DataFrame:
    """Per table: row count and the sum modulo 2^64 of the first 64 bits of every
    row's strict fingerprint, as 16 hex digits.  Order-independent; equal
    multisets give equal digests.  One scan and no shuffle: the partial sums are
    combined in a single final task.
    """
    return reduce(DataFrame.unionByName, [_checksum(name, df, tie) for name, df in tables.items()])


def _checksum(name: str, df: DataFrame, tie: str) -> DataFrame:
    digest = F.sha2(F.col("_payload"), 256)
    halves = payload_frame(df, "strict", tie).select(
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").alias("high"),
        F.conv(F.substring(digest, 9, 8), 16, 10).cast("long").alias("low"),
    )
    parts = [F.shiftright("high", 16), F.col("high"), F.shiftright("low", 16), F.col("low")]
    sums = halves.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(p.bitwiseAND(0xFFFF)), F.lit(0)).alias(f"s{i}") for i, p in enumerate(parts)],
    )
    return sums.select(F.lit(name).alias("table_name"), "rows", fold_sums("s0", "s1", "s2", "s3").alias("digest"))


def fold_sums(*columns: str) -> F.Column:
    """Sums of 16-bit parts, highest part first, as one number modulo 2^64 in hex.

    A sum of such parts stays exact in a long for 2^47 rows; what exceeds 16 bits is
    carried into the next higher part."""
    carry, digits = F.lit(0).cast("long"), []
    for name in reversed(columns):
        total = F.col(name) + carry
        digits.insert(0, F.lpad(F.hex(total.bitwiseAND(0xFFFF)), 4, "0"))
        carry = F.shiftright(total, 16)
    return F.lower(F.concat(*digits))
