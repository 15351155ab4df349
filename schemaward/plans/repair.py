"""Repair of a copy that has drifted from its source, changing only the rows that differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schemaward.functions.fingerprint import fingerprint_frame
from schemaward.operators.candidates import candidates, with_candidates
from schemaward.operators.diff import side_counts
from schemaward.plans.verify import schema_differences
from schemaward.session import write_intermediate
from schemaward.sources.endpoints import Endpoint, refuse_overwriting_sources


def repair_copy(
    spark: SparkSession, src: Endpoint, current: Endpoint, repaired: Endpoint, tables, tie: str = "down"
) -> DataFrame:
    """Write to ``repaired`` what ``current``, a copy of ``src``, should hold.

    Rows are equal as in the copy check: all columns by name, timestamps rounded to seconds.
    Equal rows stay as the copy holds them; others are left out, and missing ones come from the
    source unrounded.  A missing copy is created, and one with other column names or types is
    replaced.  Refuses to write over the source or the current copy.

    Returns per table the rows ``kept``, ``deleted`` and ``inserted``."""
    refuse_overwriting_sources(src, repaired, tables)
    refuse_overwriting_sources(current, repaired, tables)
    results = []
    for name in tables:
        source = src.read(spark, name)
        target = current.read(spark, name) if current.exists(spark, name) else None
        if target is None or schema_differences(source, target):
            repaired.write(source, name)
            deleted = F.lit(0) if target is None else F.lit(target.count())
            changes = repaired.read(spark, name).agg(F.lit(0).alias("kept"), deleted.alias("deleted"), F.count(F.lit(1)).alias("inserted"))
        else:
            counts = side_counts(source, target, "strict", tie).select("_fp", "n_source", "n_target")
            differing = write_intermediate(counts.where("n_source <> n_target"))
            repaired.write(_repaired_rows(source, target, differing, tie), name)
            both = F.least("n_source", "n_target")
            deleted = F.coalesce(F.sum(F.col("n_target") - both), F.lit(0))
            changed = differing.agg(deleted.alias("deleted"), F.sum(F.col("n_source") - both).alias("inserted"))
            rows = target.agg(F.count(F.lit(1)).alias("rows"))
            changes = changed.crossJoin(rows).withColumn("kept", F.col("rows") - F.col("deleted"))
        results.append(
            changes.select(
                F.lit(name).alias("table_name"),
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("kept", "deleted", "inserted")],
            )
        )
    return reduce(DataFrame.unionByName, results)


def _repaired_rows(source: DataFrame, target: DataFrame, differing: DataFrame, tie: str) -> DataFrame:
    """The target's rows that the source has too, and the source's rows that the target lacks.

    Only rows that may differ are shuffled; the others go straight from the target to the result."""
    compared = source.columns
    kept = F.least("n_source", "n_target")
    surplus = differing.where("n_target > n_source").select("_fp", F.col("n_target").alias("rows"), kept.alias("take"))
    lacking = differing.where("n_source > n_target").select(
        "_fp", F.col("n_source").alias("rows"), (F.col("n_source") - F.col("n_target")).alias("take")
    )
    held = with_candidates(_with_fingerprints(target, compared, tie), surplus, "_fp")
    equal = held.where("not is_candidate").select("row")
    unsure = write_intermediate(held.where("is_candidate").select("_fp", "row"))
    stay = unsure.join(surplus, "_fp", "left_anti").unionByName(_take(unsure.join(surplus, "_fp")))
    wanted = write_intermediate(candidates(_with_fingerprints(source, compared, tie), lacking, "_fp"))
    missing = _take(wanted.join(lacking, "_fp"))
    return equal.select("row.*").unionByName(stay.select("row.*")).unionByName(missing.select("row.*"))


def _with_fingerprints(table: DataFrame, compared: list[str], tie: str) -> DataFrame:
    return fingerprint_frame(table, "strict", tie, compared, keep=[F.struct("*").alias("row")])


def _take(rows: DataFrame) -> DataFrame:
    """``take`` of the ``rows`` rows with each fingerprint.

    Where only some are taken, rows are numbered within their fingerprint and stored partition,
    after those of the partitions before it: equal rows are never all brought to one task."""
    whole = rows.where("take = rows").select("_fp", "row")
    some = write_intermediate(
        rows.where("take > 0 and take < rows").select("_fp", "row", "take", F.spark_partition_id().alias("part"))
    )
    in_order = Window.partitionBy("_fp").orderBy("part")
    sizes = some.groupBy("_fp", "part").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("_fp", "part", (F.sum("size").over(in_order) - F.col("size")).alias("before"))
    number = F.row_number().over(Window.partitionBy("_fp", "part").orderBy(F.lit(0)))
    chosen = some.withColumn("number", number).join(before, ["_fp", "part"]).where("before + number <= take")
    return whole.unionByName(chosen.select("_fp", "row"))
