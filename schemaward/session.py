"""Session settings the jobs rely on."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, where jobs keep intermediate tables.

    On a cluster it must be a shared folder (``spark.checkpoint.dir``); a
    single-machine session (``local`` master) without one gets a fresh temporary
    folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="schemaward-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint directory and read it from there.

    Used where one intermediate result feeds several branches of a plan: it is
    computed once instead of once per branch, and a lost executor re-reads it
    rather than recomputing it from the source."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def temporary_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint directory.

    It stays as long as the driver runs, since results may still read it, and is removed
    when the driver ends."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, path)
    return path


def write_intermediate(df: DataFrame, level: int = 3) -> DataFrame:
    """Write ``df`` once as compressed Parquet to a temporary folder and read it back.

    For intermediate results with large values, which ``checkpoint()`` would store
    uncompressed; a higher ``level`` takes less disk and more time."""
    spark = df.sparkSession
    path = temporary_folder(spark, "intermediate")
    writer = df.write.option("compression", "zstd")
    writer.option("parquet.compression.codec.zstd.level", level).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder made by ``temporary_folder``; a stopped session leaves it."""
    context = spark.sparkContext
    if context._jsc is None:
        return
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
