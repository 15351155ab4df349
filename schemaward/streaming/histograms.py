"""Exact value counts maintained over a table that arrives as a stream of files.

Structured Streaming keeps the running counts in its checkpointed state store; no
watermark is set, so rows that arrive late or out of time order are counted like
any other.  Each micro-batch's changed counts are written to
``<output>/batch_id=<n>`` by ``foreachBatch``; rewriting a batch after a restart
replaces the same folder, so the output is exactly-once.  The current counts are
the newest version of each key.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schemaward.functions.values import render_strict


def counts_stream(stream: DataFrame, columns) -> DataFrame:
    """Running ``(column_name, value, count)`` over a streaming DataFrame."""
    types = {f.name: f.dataType for f in stream.schema.fields}
    cells = stream.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), render_strict(F.col(c), types[c]).alias("value"))
                    for c in columns
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def start_stream_histograms(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    columns,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
):
    """Start (or resume from ``checkpoint``) the counting query; it processes the
    files available now and stops.  Returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = counts_stream(reader.load(input_dir), columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every key written by :func:`start_stream_histograms`."""
    updates = spark.read.parquet(output)
    return updates.groupBy("column_name", "value").agg(F.max_by("count", "batch_id").alias("count"))



