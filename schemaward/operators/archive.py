"""Stores grown over many profiling runs: compaction, and how columns changed from run to run.

A run may hold copies of a document, and a column's values may be spread over chunks.  Both
jobs start from the same merged counts: copies count once, chunks add up, and entries whose
count is not a plain number of 1 to 18 digits are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schemaward.operators.histograms import chunked_documents, stored_bytes
from schemaward.session import write_intermediate
from schemaward.sources.store import distinct_documents, document_digest, store_documents, write_documents

RUN_COLUMN = ["collection", "run_id", "column_name"]
SOUND_COUNT = r"^[0-9]{1,18}\z"
# Entry bytes in one document of a compacted store, well below the store's document limit.
DOCUMENT_BYTES = 8 * 1024 * 1024


def _is_sound(count) -> F.Column:
    return F.coalesce(count.rlike(SOUND_COUNT), F.lit(False))


def merged_counts(docs: DataFrame) -> DataFrame:
    """``(collection, run_id, column_name, value, count, sound, faulty)``: each value text once,
    the sum of its sound counts, and its numbers of sound and faulty entries."""
    entries = distinct_documents(docs).select(
        "collection", "run_id", F.col("columnName").alias("column_name"), F.inline("entryHistograms")
    )
    sound = _is_sound(F.col("count"))
    return entries.groupBy(*RUN_COLUMN, "value").agg(
        F.coalesce(F.sum(F.when(sound, F.col("count")).cast("long")), F.lit(0)).alias("count"),
        F.count_if(sound).alias("sound"),
        F.count_if(~sound).alias("faulty"),
    )


def compact_histogram_store(
    docs: DataFrame, store, quarantine: str, document_bytes: int = DOCUMENT_BYTES
) -> DataFrame:
    """Write ``docs`` to ``store`` with every value of a column once per run.

    ``store`` must be another place than the one ``docs`` come from; a run's partition there is
    replaced.  Faulty entries go to ``quarantine`` (Parquet) with the ``oid`` of their document.
    Large columns take several documents of about ``document_bytes``; a column without sound
    entries keeps one empty document.

    Returns per collection, run and column: stored ``documents``, ``copies`` among them,
    ``entries`` and ``total`` of the compacted store, and ``faulty`` entries."""
    contents = docs.select(
        "collection", "run_id", F.col("columnName").alias("column_name"), "text_format", document_digest().alias("digest")
    )
    # One row per column and run.
    columns = write_intermediate(
        contents.groupBy(*RUN_COLUMN).agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("digest").alias("different"),
            F.max("text_format").alias("text_format"),
        )
    )
    counts = write_intermediate(merged_counts(docs))

    held = counts.where("sound > 0").select(*RUN_COLUMN, "value", "count")
    size = stored_bytes(F.col("value"), F.col("count"))
    chunks = chunked_documents(
        held, columns.select(*RUN_COLUMN), document_bytes, RUN_COLUMN, materialize_input=False, size=size
    )
    formats = columns.select("collection", "run_id", F.col("column_name").alias("columnName"), "text_format")
    compacted = store_documents(chunks, F.col("run_id")).drop("text_format")
    whole = compacted.join(formats, ["collection", "run_id", "columnName"])
    # Each run's documents go to few files.
    write_documents(whole.repartition("collection", "run_id", "chunk"), store)

    with_faults = docs.where(F.exists("entryHistograms", lambda e: ~_is_sound(e["count"])))
    distinct_documents(with_faults).select(
        "oid", "collection", "run_id", "chunk", "columnName", F.inline("entryHistograms")
    ).where(~_is_sound(F.col("count"))).write.mode("errorifexists").parquet(quarantine)

    sums = counts.groupBy(*RUN_COLUMN).agg(
        F.count_if(F.col("sound") > 0).alias("entries"), F.sum("count").alias("total"), F.sum("faulty").alias("faulty")
    )
    return columns.join(sums, RUN_COLUMN, "left").select(
        *RUN_COLUMN,
        "documents",
        (F.col("documents") - F.col("different")).alias("copies"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("entries", "total", "faulty")],
    )


def histogram_timeline(docs: DataFrame) -> DataFrame:
    """How far each column's distribution moved from run to run.

    One row per collection, column and run with a document: ``rows`` and ``distinct_values``;
    the ``previous_run`` that has a document for the column, the values that are new since then
    and gone since then, and ``shift``, half the sum of the absolute changes of all values'
    shares: 0 for equal distributions, 1 for disjoint ones, null when either run has no rows.
    A column's first run has nulls there.

    Every count goes to its own run and to the one after it, so that one aggregate by value
    compares neighbouring runs."""
    column = ["collection", "column_name"]
    counts = write_intermediate(merged_counts(docs).where("count > 0").select(*RUN_COLUMN, "value", "count"))
    sizes = counts.groupBy(*RUN_COLUMN).agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_values"))
    in_time = Window.partitionBy(*column).orderBy("run_id")
    # One row per column and run.
    runs = write_intermediate(
        docs.select("collection", "run_id", F.col("columnName").alias("column_name"))
        .distinct()
        .join(sizes, RUN_COLUMN, "left")
        .na.fill(0, ["rows", "distinct_values"])
        .select(
            *RUN_COLUMN, "rows", "distinct_values",
            F.lag("run_id").over(in_time).alias("previous_run"),
            F.lag("rows").over(in_time).alias("previous_rows"),
            F.lead("run_id").over(in_time).alias("next_run"),
        )
    )
    nothing = F.lit(0).cast("long")
    own = F.struct(F.col("run_id"), F.col("count").alias("now"), nothing.alias("before"))
    following = F.struct(F.col("next_run").alias("run_id"), nothing.alias("now"), F.col("count").alias("before"))
    values = (
        counts.join(runs.select(*RUN_COLUMN, "next_run"), RUN_COLUMN)
        .select(*column, "value", F.explode(F.array(own, following)).alias("side"))
        .select(*column, "value", "side.*")
        .where("run_id is not null")
        .groupBy(*RUN_COLUMN, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    moved = F.abs(F.try_divide("now", "rows") - F.try_divide("before", "previous_rows"))
    changes = (
        values.join(runs.select(*RUN_COLUMN, "rows", "previous_rows"), RUN_COLUMN)
        .groupBy(*RUN_COLUMN)
        .agg(
            F.count_if(F.col("before") == 0).alias("new_values"),
            F.count_if(F.col("now") == 0).alias("gone_values"),
            (F.sum(moved) / 2).alias("shift"),
        )
    )
    later = F.col("previous_run").isNotNull()
    comparable = later & (F.col("rows") > 0) & (F.col("previous_rows") > 0)
    return runs.join(changes, RUN_COLUMN, "left").select(
        *column,
        "run_id",
        "rows",
        "distinct_values",
        "previous_run",
        F.when(later, F.coalesce("new_values", nothing)).alias("new_values"),
        F.when(later, F.coalesce("gone_values", nothing)).alias("gone_values"),
        F.when(comparable, F.col("shift")).alias("shift"),
    )


def write_lifetimes(docs: DataFrame, store: str) -> DataFrame:
    """Write the histograms of all runs to the new folder ``store``, each unchanged count once.

    A row holds for a value's ``count`` from ``first_run`` to ``last_run``, successive runs of its
    column; a changed count, or a run without the value, begins another row.  A run without any
    document for the column ends nothing.  Counts are those of a compacted store.  Which runs a
    column has is stored beside them, so :func:`read_run` gives any run back.  Returns the rows."""
    column = ["collection", "column_name"]
    in_time = Window.partitionBy(*column).orderBy("run_id")
    # One row per column and run.
    runs = docs.select("collection", F.col("columnName").alias("column_name"), "run_id").distinct()
    runs = write_intermediate(runs.withColumn("number", F.row_number().over(in_time)))
    counts = merged_counts(docs).where("sound > 0").join(runs, RUN_COLUMN)
    # At most one row per run.
    of_value = Window.partitionBy(*column, "value").orderBy("number")
    goes_on = (F.col("count") == F.lag("count").over(of_value)) & (F.col("number") == F.lag("number").over(of_value) + 1)
    stretches = counts.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("stretch", F.sum("begins").over(of_value))
    lifetimes = stretches.groupBy(*column, "value", "stretch").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), F.first("count").alias("count")
    )
    lifetimes.drop("stretch").write.partitionBy("collection").parquet(f"{store}/lifetimes")
    runs.drop("number").write.parquet(f"{store}/runs")
    return docs.sparkSession.read.schema(LIFETIMES).parquet(f"{store}/lifetimes")


LIFETIMES = "collection string, column_name string, value string, first_run string, last_run string, count long"


def read_run(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """``(collection, column_name, value, count)`` of one run from a store of lifetimes.

    A column that the run had without entries gives no rows; the folder ``runs`` lists it."""
    held = spark.read.parquet(f"{store}/runs").where(F.col("run_id") == run_id).drop("run_id")
    alive = spark.read.schema(LIFETIMES).parquet(f"{store}/lifetimes").where(F.lit(run_id).between(F.col("first_run"), F.col("last_run")))
    # One row per column.
    return alive.join(held, ["collection", "column_name"], "left_semi").drop("first_run", "last_run")
