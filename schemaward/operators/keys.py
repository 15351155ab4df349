"""Keys and references between columns, found from the values themselves.

A copy keeps no keys, so they have to be found again before they can be declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.operators.histograms import schema_histograms
from schemaward.session import write_intermediate
from schemaward.sources.endpoints import columns_frame

COLUMN = ["table_name", "column_name"]


def foreign_key_candidates(spark: SparkSession, tables: dict) -> DataFrame:
    """Columns that share values with a key of the same type, in any of ``tables``.

    A key is a column without NULLs whose values never repeat.  Per child column and key:
    ``rows`` with a value and ``orphans`` among them whose value is not in the key;
    ``child_values`` and ``orphan_values`` say the same of distinct values.  No orphans means a
    full reference; chance overlaps are listed too.

    Works on value counts, so a value costs one row per column however often it occurs, and a
    join by value meets at most every column that holds it."""
    types = columns_frame(spark, {name: df.schema for name, df in tables.items()})
    # types and columns have one row per column of the schema.
    counts = write_intermediate(
        schema_histograms(spark, tables).join(F.broadcast(types.select(*COLUMN, "type_name")), COLUMN)
    )
    present = F.col("value").isNotNull()
    columns = write_intermediate(
        counts.groupBy(*COLUMN).agg(
            F.coalesce(F.sum(F.when(present, F.col("count"))), F.lit(0)).alias("rows"),
            F.count("value").alias("child_values"),
            (F.max("count") == 1).alias("unique"),
            (F.count_if(~present) == 0).alias("complete"),
        )
    )
    keys = columns.where("unique and complete").select(*COLUMN)
    parents = counts.join(F.broadcast(keys), COLUMN, "left_semi").select(
        "type_name", "value", F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column")
    )
    same = (F.col("table_name") == F.col("parent_table")) & (F.col("column_name") == F.col("parent_column"))
    shared = (
        counts.join(parents, ["type_name", "value"])
        .where(~same)
        .groupBy(*COLUMN, "parent_table", "parent_column")
        .agg(F.sum("count").alias("found_rows"), F.count(F.lit(1)).alias("found_values"))
    )
    return shared.join(F.broadcast(columns), COLUMN).select(
        F.col("table_name").alias("child_table"),
        F.col("column_name").alias("child_column"),
        "parent_table",
        "parent_column",
        "rows",
        (F.col("rows") - F.col("found_rows")).alias("orphans"),
        "child_values",
        (F.col("child_values") - F.col("found_values")).alias("orphan_values"),
    )
