"""The histogram store: one document per column, chunk and profiling run.

Documents keep the legacy store layout so old and new runs can be read
together::

    oid string, collection string, run_id string, chunk int, written_at timestamp_ntz,
    columnName string, entryHistograms array<struct<value string, count string>>,
    text_format string

``collection`` is the profiled table and ``run_id`` a text that sorts by time.
``text_format`` is ``strict`` for documents this library writes (NULL stored as a
real null) and missing for documents of the legacy format (NULL stored as the
text ``null``).

New runs are written partitioned by ``collection`` and ``run_id`` with dynamic
partition overwrite: writing a table's documents for a run replaces exactly that
partition, so earlier runs stay untouched and a rerun never leaves duplicates.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY_TYPE = T.ArrayType(
    T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.StringType())])
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("oid", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("columnName", T.StringType()),
        T.StructField("entryHistograms", ENTRY_TYPE),
        T.StructField("text_format", T.StringType()),
    ]
)

DOCUMENT_COLUMNS = ["oid", "collection", "run_id", "chunk", "written_at", "columnName", "entryHistograms"]
STORE_FORMATS = ("parquet", "json", "orc")


@dataclass(frozen=True)
class StoreLocation:
    """Where the documents live and in which file format.  A plain path string
    means a Parquet store."""

    path: str
    format: str = "parquet"

    def __post_init__(self):
        if self.format not in STORE_FORMATS:
            raise ValueError(f"unknown store format {self.format!r}")


def _location(store) -> StoreLocation:
    return store if isinstance(store, StoreLocation) else StoreLocation(str(store))


def scan_store(spark: SparkSession, store) -> DataFrame:
    """Every document in the store; an empty DataFrame when nothing was written yet."""
    from schemaward.sources.endpoints import path_exists

    loc = _location(store)
    if not path_exists(spark, loc.path):
        return spark.createDataFrame([], STORE_SCHEMA)
    df = spark.read.schema(STORE_SCHEMA).format(loc.format).load(loc.path)
    return df.select(*[f.name for f in STORE_SCHEMA.fields])


def histogram_store_scan(spark: SparkSession, store, collection: str) -> DataFrame:
    """All stored documents of one table's collection, as stored, repeats kept.

    The filter on ``collection`` prunes partitions of a partitioned store and is
    pushed into the Parquet scan of a single-file one.
    """
    return scan_store(spark, store).where(F.col("collection") == F.lit(collection))


def document_digest() -> F.Column:
    """Content key of a document: equal for documents with the same chunk, column and
    multiset of entries.  Hashing keeps the entry arrays out of grouping shuffles."""
    return F.sha2(
        F.to_json(
            F.struct(
                F.col("chunk"),
                F.col("columnName"),
                F.array_sort(F.col("entryHistograms")).alias("entries"),
            )
        ),
        256,
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Documents equal in collection, run, chunk, column and entries count once."""
    return (
        docs.withColumn("_digest", document_digest())
        .dropDuplicates(["collection", "run_id", "_digest"])
        .drop("_digest")
    )


def select_runs(docs: DataFrame, run: str = "latest") -> DataFrame:
    """Keep each collection's chosen run: ``latest`` (greatest run_id), ``first``
    (least) or a given run id.  The choice is per table, not per column, so an old
    document never stands in for a missing one."""
    if run in ("latest", "first"):
        pick = F.max("run_id") if run == "latest" else F.min("run_id")
        chosen = docs.groupBy("collection").agg(pick.alias("run_id"))
        # One row per collection: bounded by the number of tables.
        return docs.join(F.broadcast(chosen), ["collection", "run_id"], "left_semi")
    return docs.where(F.col("run_id") == F.lit(run))


def histogram_lookup(spark: SparkSession, store, collection: str, column: str, run: str = "latest") -> DataFrame:
    """Every document of one column in its table's chosen run, all chunks and repeats."""
    docs = histogram_store_scan(spark, store, collection)
    return select_runs(docs, run).where(F.col("columnName") == F.lit(column))


COUNT_TEXT = r"^[+-]?[0-9]+\z"


def parse_count(text: F.Column) -> F.Column:
    """A stored count text read as a base-10 integer; NULL when it is not one."""
    return F.when(text.rlike(COUNT_TEXT), text.try_cast("long"))


def histogram_entries(docs: DataFrame) -> DataFrame:
    """One row per stored entry: value text unchanged and count parsed as a long."""
    return docs.select(
        "oid",
        "collection",
        "run_id",
        "chunk",
        F.col("columnName").alias("column_name"),
        "text_format",
        F.inline("entryHistograms"),
    ).select(
        "oid",
        "collection",
        "run_id",
        "chunk",
        "column_name",
        "text_format",
        "value",
        F.col("count").alias("count_text"),
        parse_count(F.col("count")).alias("count"),
    )


def new_run_id(spark: SparkSession, store) -> str:
    """A run id that sorts by time and after every run already in the store."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    latest = scan_store(spark, store).agg(F.max("run_id")).first()[0]
    if latest is not None and latest >= now:
        now = latest + "+"
    return now


def store_documents(documents: DataFrame, run_id: str, written_at: _dt.datetime | None = None) -> DataFrame:
    """Give long-form documents ``(collection, column_name, chunk, entries)`` their
    store columns.  The oid is derived from the document's key, so a retried task
    writes the same oid."""
    written = written_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    key = F.concat_ws(
        "\u0001", F.col("collection"), F.lit(run_id), F.col("column_name"), F.col("chunk").cast("string")
    )
    return documents.select(
        F.substring(F.sha2(key, 256), 1, 24).alias("oid"),
        F.col("collection"),
        F.lit(run_id).alias("run_id"),
        F.col("chunk").cast("int").alias("chunk"),
        F.lit(written).cast("timestamp_ntz").alias("written_at"),
        F.col("column_name").alias("columnName"),
        F.transform(
            F.col("entries"),
            lambda e: F.struct(e["value"].alias("value"), e["count"].cast("string").alias("count")),
        ).alias("entryHistograms"),
        F.lit("strict").alias("text_format"),
    )


def write_documents(docs: DataFrame, store) -> None:
    """Write store documents, replacing only the (collection, run_id) partitions
    they belong to."""
    loc = _location(store)
    (
        docs.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("collection", "run_id")
        .format(loc.format)
        .save(loc.path)
    )


def runs_in_store(docs: DataFrame) -> DataFrame:
    """Per collection and run: documents, distinct documents, columns, chunks and
    the first and last write time."""
    digest = document_digest()
    return docs.groupBy("collection", "run_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(digest).alias("distinct_documents"),
        F.count_distinct("columnName").alias("columns"),
        F.count_distinct("chunk").alias("chunks"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


def earliest_documents(docs: DataFrame) -> DataFrame:
    """Per collection and column, the earliest written document across all runs and
    chunks (ties broken by oid) - the document the legacy check read."""
    w = Window.partitionBy("collection", "columnName").orderBy("written_at", "oid")
    keys = docs.select("collection", "columnName", "written_at", "oid")
    first = keys.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select("oid")
    return docs.join(first, "oid", "left_semi")
