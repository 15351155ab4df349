"""Verification jobs: compare copies with their sources and stored histograms with
the current tables.  Each returns a findings DataFrame; :func:`raise_if_findings`
turns findings into a failure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.operators.checks import verify_histogram_findings, verify_histogram_findings_compat
from schemaward.operators.diff import FINDING_SCHEMA as COPY_FINDING_SCHEMA
from schemaward.operators.diff import row_findings, side_counts
from schemaward.session import materialize
from schemaward.sources.endpoints import Endpoint


class VerificationFailed(AssertionError):
    """Raised when a verification job found differences."""

    def __init__(self, what: str, count: int, sample: list):
        self.count = count
        self.sample = sample
        lines = "\n".join(str(r.asDict()) for r in sample)
        super().__init__(f"{what}: {count} finding(s); first ones:\n{lines}")


def raise_if_findings(findings: DataFrame, what: str = "verification", sample: int = 20) -> int:
    """Raise :class:`VerificationFailed` when ``findings`` has rows; return the count.

    Only the count and a short sample for the message reach the driver; the findings are
    computed once for both."""
    findings = materialize(findings)
    n = findings.count()
    if n:
        raise VerificationFailed(what, n, findings.limit(sample).collect())
    return n


def schema_differences(source: DataFrame, target: DataFrame) -> list[tuple[str, str | None, str | None]]:
    """``(column, source_type, target_type)`` for columns on one side only or with
    different types.  Names compare exactly; column order does not matter."""
    s = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    t = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    out = []
    for name in list(s) + [n for n in t if n not in s]:
        if s.get(name) != t.get(name):
            out.append((name, s.get(name), t.get(name)))
    return out


def check_copy_schema(spark: SparkSession, src: Endpoint, dst: Endpoint, tables) -> DataFrame:
    """``missing_table`` per source table without a copy, ``schema_mismatch`` per
    column that is missing on one side or typed differently.  Metadata only."""
    rows = []
    for t in tables:
        if not dst.exists(spark, t):
            rows.append((t, "missing_table", None, None, None))
            continue
        for col, st, tt in schema_differences(src.read(spark, t), dst.read(spark, t)):
            rows.append((t, "schema_mismatch", col, st, tt))
    return spark.createDataFrame(
        rows, "table_name string, kind string, column_name string, source_type string, target_type string"
    )


def verify_copy(
    spark: SparkSession, src: Endpoint, dst: Endpoint, tables, mode: str = "strict", tie: str = "down"
) -> DataFrame:
    """Compare each source table with its copy as multisets of rows.

    ``mode`` is ``strict`` (all columns by name, length-prefixed payload, SHA-256)
    or ``compat`` (the legacy positional window, payload and 64-bit hash).
    ``tie`` rounds timestamps to seconds with exact halves ``down`` or ``up``, or
    ``none`` keeps the microseconds.  A missing copy is a ``missing_table`` finding,
    a copy with other column names or types a ``schema_mismatch``; tables present
    only in the target are ignored.  All row comparisons run as one job.
    """
    meta = []
    parts = []
    for t in tables:
        if not dst.exists(spark, t):
            meta.append((t, "missing_table", None, None))
            continue
        source, target = src.read(spark, t), dst.read(spark, t)
        if schema_differences(source, target):
            meta.append((t, "schema_mismatch", None, None))
            continue
        parts.append(row_findings(t, source, target, mode, tie))
    parts.append(spark.createDataFrame(meta, COPY_FINDING_SCHEMA))
    return reduce(DataFrame.unionByName, parts)


SUMMARY_SCHEMA = (
    "table_name string, status string, source_rows long, target_rows long, source_only long, "
    "source_surplus long, target_only long, target_surplus long"
)


def verify_copy_summary(
    spark: SparkSession, src: Endpoint, dst: Endpoint, tables, mode: str = "strict", tie: str = "down"
) -> DataFrame:
    """One row per table pair: ``status`` (``equal``, ``differs``, ``missing_table``,
    ``schema_mismatch``), rows on each side, and the number of fingerprints and rows
    in surplus on each side.

    Computed from the same per-fingerprint aggregate as :func:`verify_copy`, folded
    once more per table; nothing is scanned twice."""
    meta = []
    parts = []
    for t in tables:
        if not dst.exists(spark, t):
            meta.append((t, "missing_table", None, None, None, None, None, None))
            continue
        source, target = src.read(spark, t), dst.read(spark, t)
        if schema_differences(source, target):
            meta.append((t, "schema_mismatch", None, None, None, None, None, None))
            continue
        c = side_counts(source, target, mode, tie)
        extra_s = F.greatest(F.col("n_source") - F.col("n_target"), F.lit(0))
        extra_t = F.greatest(F.col("n_target") - F.col("n_source"), F.lit(0))
        agg = c.agg(
            F.coalesce(F.sum("n_source"), F.lit(0)).alias("source_rows"),
            F.coalesce(F.sum("n_target"), F.lit(0)).alias("target_rows"),
            F.count_if(extra_s > 0).alias("source_only"),
            F.coalesce(F.sum(extra_s), F.lit(0)).alias("source_surplus"),
            F.count_if(extra_t > 0).alias("target_only"),
            F.coalesce(F.sum(extra_t), F.lit(0)).alias("target_surplus"),
        )
        status = F.when((F.col("source_only") + F.col("target_only")) == 0, F.lit("equal")).otherwise(F.lit("differs"))
        parts.append(
            agg.select(
                F.lit(t).alias("table_name"),
                status.alias("status"),
                *[F.col(n).cast("long").alias(n) for n in agg.columns],
            )
        )
    parts.append(spark.createDataFrame(meta, SUMMARY_SCHEMA))
    return reduce(DataFrame.unionByName, parts)


def verify_histograms(
    spark: SparkSession, src: Endpoint, docs: DataFrame, tables, run: str = "latest", mode: str = "strict"
) -> DataFrame:
    """Check each source table's stored histograms against the current table.

    ``strict`` reads the chosen run (``latest``, ``first`` or a run id) per table,
    counts identical documents once and sums a value's counts over chunks.
    ``compat`` checks the earliest written document per column, entry by entry.
    """
    frames = {t: src.read_columnar(spark, t) for t in tables}
    if mode == "compat":
        return verify_histogram_findings_compat(spark, frames, docs)
    return verify_histogram_findings(spark, frames, docs, run)
