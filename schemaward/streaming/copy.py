"""Copy a table that arrives as a stream of files into a target table.

The file sink commits each micro-batch in its ``_spark_metadata`` log together
with the checkpointed source offsets, so after a stop and restart every input
row is in the target exactly once; readers of the target see committed files
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def start_stream_copy(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
):
    """Start (or resume from ``checkpoint``) appending the stream to ``target``;
    it processes the files available now and stops."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.load(input_dir)
        .writeStream.format(fmt)
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_target(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(target)
