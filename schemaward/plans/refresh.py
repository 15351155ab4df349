"""Bring a stored profile up to date from the rows that changed.

A column's value counts are sums over rows, so a profile follows from an earlier one by
subtracting the values of removed rows and adding those of new ones.  The work grows with the
changes and the number of different values, not with the table.  Changes come from a log, or
from two states of the table, whose fingerprints tell which rows differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemaward.functions.values import column, render
from schemaward.operators.candidates import candidates
from schemaward.operators.histograms import chunked_documents, stored_bytes
from schemaward.plans.migrate import STORE_CHUNK_BYTES
from schemaward.session import write_intermediate
from schemaward.sources.store import histogram_store_scan, store_documents, write_documents

NESTED = (T.ArrayType, T.StructType, T.MapType)


def row_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Rows that occur more often in one of two states of a table.

    Each different row once, with all columns in the struct ``row``, and ``removed`` and
    ``added``, by how many it became fewer or more.  NULL equals NULL; columns go by name."""
    other = {f.name: f.dataType for f in now.schema.fields}
    as_text = {f.name for f in before.schema.fields if f.dataType != other[f.name] or isinstance(f.dataType, NESTED)}
    sides = [_with_codes(table, before.columns, as_text) for table in (before, now)]
    code = ["code_a", "code_b"]
    marked = [side.select(*code, F.lit(n).alias("step")) for side, n in zip(sides, (-1, 1))]
    changes = write_intermediate(
        marked[0].union(marked[1]).groupBy(*code).agg(F.sum("step").alias("change")).where("change <> 0")
    )
    # A removed row is found in the earlier state, an added one in the later.
    found = []
    for side, n in zip(sides, (-1, 1)):
        wanted = changes.where(f"change * {n} > 0")
        found.append(candidates(side, wanted, *code).join(wanted, code).dropDuplicates(code))
    return found[0].unionByName(found[1]).select(
        "row",
        F.greatest(-F.col("change"), F.lit(0)).cast("long").alias("removed"),
        F.greatest(F.col("change"), F.lit(0)).cast("long").alias("added"),
    )


def _with_codes(table: DataFrame, columns: list[str], as_text: set[str]) -> DataFrame:
    """Each ``row`` with two 64-bit codes of its values, which differ for different rows.

    Values in the columns ``as_text`` take part in their text form, others as they are."""
    types = {f.name: f.dataType for f in table.schema.fields}
    row = table.select(F.struct(*map(column, columns)).alias("row"))
    values = [F.col("row").getField(c) for c in columns]
    values = [render(v, types[c]) if c in as_text else v for c, v in zip(columns, values)]
    parts = [part for v in values for part in (v.isNull(), v)]
    codes = [F.xxhash64(F.lit(salt), *parts).alias(name) for name, salt in (("code_a", 1), ("code_b", 2))]
    return row.select("row", *codes)


def changed_values(changes: DataFrame) -> DataFrame:
    """``(column_name, value, removed, added)``: the rows of ``changes`` by their values."""
    parts = [
        changes.groupBy(F.col("row").getField(field.name).alias("value"))
        .agg(F.sum("removed").alias("removed"), F.sum("added").alias("added"))
        .select(F.lit(field.name).alias("column_name"), render(F.col("value"), field.dataType).alias("value"), "removed", "added")
        for field in changes.schema["row"].dataType.fields
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_profile(
    spark: SparkSession, store, table: str, changes: DataFrame, from_run: str, to_run: str
) -> DataFrame:
    """Store a table's profile after ``changes`` as ``to_run``, made from ``from_run``, that before.

    ``changes`` holds rows with their numbers, as :func:`row_changes` returns them; a changed row
    is one removed and one added.  Returns one row per column and value of either state: its count ``before``, the rows with
    it that were ``removed`` and ``added``, and its ``count`` now.  Values that are gone have
    count 0 and are not stored.  ``from_run`` stays as it was."""
    if from_run == to_run:
        raise ValueError("the refreshed profile needs a run of its own")
    stored = histogram_store_scan(spark, store, table).where(F.col("run_id") == from_run)
    counts = stored.select(F.col("columnName").alias("column_name"), F.inline("entryHistograms"))
    nothing = F.lit(0).cast("long")
    earlier = counts.select(
        "column_name", "value", F.col("count").cast("long").alias("before"), nothing.alias("removed"), nothing.alias("added")
    )
    values = changed_values(write_intermediate(changes)).withColumn("before", nothing)
    merged = write_intermediate(
        earlier.unionByName(values)
        .groupBy("column_name", "value")
        .agg(*[F.sum(name).alias(name) for name in ("before", "removed", "added")])
        .withColumn("count", F.col("before") - F.col("removed") + F.col("added"))
    )
    held = merged.where("count > 0").select(F.lit(table).alias("collection"), "column_name", "value", "count")
    columns = spark.createDataFrame([(table, name) for name in changes.schema["row"].dataType.names], "collection string, column_name string")
    chunks = chunked_documents(
        held, columns, STORE_CHUNK_BYTES, ("collection", "column_name"), materialize_input=False,
        size=stored_bytes(F.col("value"), F.col("count")),
    )
    write_documents(store_documents(chunks, to_run), store)
    return merged
