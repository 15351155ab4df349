"""Exact value-frequency histograms and histogram documents.

A histogram is one row per distinct value of a column with its row count; NULL
is its own group.  Values are grouped as typed values (so ``0.0`` and ``-0.0``
fall together, strings and binary compare byte for byte) and only the distinct
values are rendered as text.

Plan: for each column a ``groupBy(column).count()``.  Each branch reads one
column of a columnar source, aggregates partially inside the map tasks (so a hot
value costs one row per task, not a skewed shuffle partition) and shuffles only
distinct values.  The branches are combined with ``unionByName`` into one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemaward.functions import values
from schemaward.functions.values import render
from schemaward.session import materialize

HISTOGRAM_COLUMNS = ["column_name", "value", "count"]
# Bytes that a stored document needs for each entry besides its two texts: element types,
# field names, lengths and the entry's index in the list.
ENTRY_OVERHEAD = 38
# No row of a result can come near 2 GiB.
MAX_ROW_BYTES = 1 << 30


def column_histogram(df: DataFrame, column: str) -> DataFrame:
    """``(value, count)``: rows per distinct typed value of one column, NULL included."""
    return df.groupBy(values.column(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))


def _typed_branch(df: DataFrame, column: str, dtype: T.DataType, mode: str) -> DataFrame:
    return column_histogram(df, column).select(
        F.lit(column).alias("column_name"),
        render(F.col("value"), dtype, mode).alias("value"),
        F.col("count"),
    )


def table_histograms(df: DataFrame, mode: str = "strict", columns=None) -> DataFrame:
    """``(column_name, value, count)`` for every column of ``df``.

    ``mode`` chooses the text form of ``value`` (``strict``: NULL stays null;
    ``compat``: the legacy profiler's forms).
    """
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, value string, count long")
    types = {f.name: f.dataType for f in df.schema.fields}
    return reduce(DataFrame.unionByName, [_typed_branch(df, c, types[c], mode) for c in cols])


def schema_histograms(spark: SparkSession, tables: dict, mode: str = "strict") -> DataFrame:
    """``(table_name, column_name, value, count)`` for every column of every table.

    ``tables`` maps table names to DataFrames; all histograms are one plan and one
    job.
    """
    parts = [
        table_histograms(df, mode).select(F.lit(name).alias("table_name"), *HISTOGRAM_COLUMNS)
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, value string, count long")
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Documents
# ---------------------------------------------------------------------------


def _columns_of(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``(column_name, position)`` of ``df``'s schema: one row per column."""
    return spark.createDataFrame([(n, i) for i, n in enumerate(df.columns)], "column_name string, position int")


def histogram_documents(df: DataFrame, mode: str = "strict", max_bytes: int = MAX_ROW_BYTES) -> DataFrame:
    """One document per column: ``columnName`` and the list of ``(value, count)``.

    Entries are sorted by value, NULL first, other texts in code-point order.  A
    column of an empty table gets an empty list.  The whole column's entries form
    one row, as the document format requires; for columns with many distinct
    values use :func:`histogram_documents_chunked`.  The column sizes are checked first
    (a small aggregate), and a column whose document would exceed ``max_bytes``
    raises :class:`DocumentTooLarge` before any list is built.
    """
    spark = df.sparkSession
    hist = materialize(table_histograms(df, mode))
    _refuse_large_documents(hist, max_bytes)
    if mode == "compat":
        entry = F.struct(F.col("value"), F.col("count").cast("string").alias("count"))
    else:
        entry = F.struct(F.col("value"), F.col("count"))
    docs = hist.groupBy("column_name").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    # The column list is schema metadata: one row per column.
    cols = _columns_of(spark, df)
    empty = F.array().cast(docs.schema["entries"].dataType)
    # Each document row carries a whole column's entries, so it is not broadcast.
    return cols.join(docs, "column_name", "left").select(
        F.col("column_name").alias("columnName"), F.coalesce("entries", empty).alias("entryHistograms")
    )


def entry_bytes(value: F.Column) -> F.Column:
    """Stored size of one entry: UTF-8 length of its text (0 for NULL) plus 8."""
    return F.coalesce(F.octet_length(value), F.lit(0)) + F.lit(8)


def stored_bytes(value: F.Column, count: F.Column) -> F.Column:
    """What one entry adds to a document of the store, where counts are texts too."""
    return F.coalesce(F.octet_length(value), F.lit(0)) + F.octet_length(count.cast("string")) + ENTRY_OVERHEAD


def chunk_count(total_bytes: F.Column, limit: int) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(total_bytes / F.lit(limit))).cast("int")


def chunk_of(value: F.Column, chunks: F.Column) -> F.Column:
    """Chunk of a value: a hash of the value alone, independent of row order or run."""
    return F.pmod(F.xxhash64(value), chunks.cast("long")).cast("int")


def chunked_documents(
    hist: DataFrame, columns: DataFrame, limit: int, keys=("column_name",), materialize_input: bool = True,
    size: F.Column | None = None,
) -> DataFrame:
    """Split each column's histogram into ``k = max(1, ceil(S / limit))`` documents,
    ``S`` the column's total entry size; every entry lies in exactly one chunk.  ``size`` is
    the size of an entry, by default :func:`entry_bytes`.

    ``hist`` is long-form ``(*keys, value, count)``; ``columns`` lists every
    ``keys`` combination, so empty columns still get one empty chunk.  Each group
    holds about ``limit`` bytes, so no task collects an unbounded list.
    """
    keys = list(keys)
    if materialize_input:
        # The histogram feeds both the size plan and the chunks: compute it once.
        hist = materialize(hist)
    sizes = hist.groupBy(*keys).agg(F.sum(entry_bytes(F.col("value")) if size is None else size).alias("bytes"))
    # sizes and columns have one row per column of the schema.
    plan = columns.join(F.broadcast(sizes), keys, "left").select(
        *keys, chunk_count(F.coalesce("bytes", F.lit(0)), limit).alias("chunks")
    )
    placed = hist.join(F.broadcast(plan), keys).withColumn("chunk", chunk_of(F.col("value"), F.col("chunks")))
    grouped = placed.groupBy(*keys, "chunk", "chunks").agg(
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("entries")
    )
    all_chunks = plan.select(*keys, "chunks", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    empty = F.array().cast(grouped.schema["entries"].dataType)
    return all_chunks.join(grouped, [*keys, "chunk", "chunks"], "left").select(
        *keys,
        F.col("chunk").cast("int").alias("chunk"),
        F.col("chunks").cast("int").alias("chunks"),
        F.coalesce("entries", empty).alias("entries"),
    )


def histogram_documents_chunked(df: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """``(column_name, chunk, chunks, entries)`` for one table, strict text form."""
    hist = table_histograms(df, "strict")
    cols = _columns_of(df.sparkSession, df).select("column_name")
    return chunked_documents(hist, cols, limit)


class DocumentTooLarge(ValueError):
    """A histogram document would exceed the store's size limit."""


def _refuse_large_documents(hist: DataFrame, max_bytes: int) -> None:
    """Raise when a column's entries would exceed ``max_bytes``; only the names
    and sizes of oversized columns reach the driver."""
    sizes = hist.groupBy("column_name").agg(
        F.sum(stored_bytes(F.col("value"), F.col("count"))).alias("bytes")
    )
    too_big = sizes.where(F.col("bytes") > F.lit(max_bytes)).select("column_name", "bytes").collect()
    if too_big:
        names = ", ".join(f"{r.column_name} ({r.bytes} bytes)" for r in too_big)
        raise DocumentTooLarge(f"histogram documents exceed {max_bytes} bytes: {names}")


def histogram_documents_compat(df: DataFrame, max_bytes: int = 16 * 1024 * 1024) -> DataFrame:
    """Documents in the legacy store format: value and count as text, NULL as
    ``null``, one per column.  Raises :class:`DocumentTooLarge` when a column's
    document would not fit in ``max_bytes``; it is never truncated."""
    return histogram_documents(df, "compat", max_bytes=max_bytes)


# ---------------------------------------------------------------------------
# Reading stored histograms back
# ---------------------------------------------------------------------------


def merged_histograms(entries: DataFrame) -> DataFrame:
    """Sum each value text's counts over a run's documents for a column.

    ``entries`` is the long form of distinct documents (see
    ``store.histogram_entries``).  Texts compare byte for byte.  ``count`` is NULL
    when any of the summed counts is not an integer.
    """
    return entries.groupBy("collection", "run_id", "column_name", "value").agg(
        F.when(F.count_if(F.col("count").isNull()) > 0, F.lit(None).cast("long"))
        .otherwise(F.sum("count"))
        .alias("count")
    )


def histogram_totals(docs: DataFrame) -> DataFrame:
    """Per collection, run and column: distinct documents and the sum of their counts.

    Each document's entries are summed in place with a higher-order function, so
    empty documents count as 0 and no entry leaves the task that reads it.
    """
    from schemaward.sources.store import COUNT_TEXT, document_digest

    per_doc = docs.select(
        "collection",
        "run_id",
        F.col("columnName").alias("column_name"),
        document_digest().alias("digest"),
        F.aggregate(
            "entryHistograms",
            F.lit(0).cast("long"),
            lambda acc, e: acc + F.coalesce(F.when(e["count"].rlike(COUNT_TEXT), e["count"].try_cast("long")), F.lit(0).cast("long")),
        ).alias("total"),
    ).dropDuplicates(["collection", "run_id", "digest"])
    return per_doc.groupBy("collection", "run_id", "column_name").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("total").alias("total")
    )


def histogram_run_diff(entries: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Values whose merged count differs between two runs; 0 where a text is absent.

    One aggregate over both runs instead of a join of two aggregates.
    """
    both = entries.where(F.col("run_id").isin(run_a, run_b))
    per_value = both.groupBy("column_name", "value").agg(
        F.coalesce(F.sum(F.when(F.col("run_id") == run_a, F.col("count"))), F.lit(0)).cast("long").alias("count_a"),
        F.coalesce(F.sum(F.when(F.col("run_id") == run_b, F.col("count"))), F.lit(0)).cast("long").alias("count_b"),
    )
    return per_value.where(F.col("count_a") != F.col("count_b"))
