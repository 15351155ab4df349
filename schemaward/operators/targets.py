"""What a target can hold, and which copied rows break the source's constraints.

Both jobs read the column catalog on the driver (one row per column) and turn it into one
aggregate or filter per table, so each table is scanned once for all its columns."""

from __future__ import annotations

import re
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemaward.functions.values import TIMESTAMP_TYPES
from schemaward.sources.endpoints import Endpoint

# The first and last time that a timestamp column of the target holds, in UTC, and the most
# bytes of its text and blob columns.
FIRST_TIMESTAMP, LAST_TIMESTAMP = "1970-01-01 00:00:01", "2038-01-19 03:14:07.499999"
TEXT_BYTES = 65_535
FITS = ("fraction_lost", "out_of_range", "too_long", "bad_characters")


def preflight_target_types(
    spark: SparkSession, src: Endpoint, columns: DataFrame, schema: str, target_schema: str
) -> DataFrame:
    """Per column of ``schema``: source values that the target's column type cannot hold.

    ``columns`` is the column catalog of both schemas.  ``fraction_lost`` counts times with more
    fraction digits than the target keeps, ``out_of_range`` times outside a timestamp's range,
    ``too_long`` texts and binaries above 65,535 bytes, ``bad_characters`` texts with characters
    above U+FFFF.  A column without a counterpart has nulls."""
    key = ["table_name", "column_name"]
    target = columns.where(F.col("table_schema") == target_schema).select(*key, F.col("column_type").alias("target_type"))
    listed = columns.where(F.col("table_schema") == schema).select(*key).join(target, key, "left").distinct().collect()
    tables: dict[str, dict[str, str]] = {}
    for row in listed:
        if row.target_type is not None:
            tables.setdefault(row.table_name, {})[row.column_name] = row.target_type
    parts = [_unfit_values(src.read(spark, name), name, types) for name, types in sorted(tables.items())]
    result = "table_name string, column_name string, target_type string, " + ", ".join(f"{n} long" for n in FITS)
    without = [(r.table_name, r.column_name, *[None] * 5) for r in listed if r.target_type is None]
    return reduce(DataFrame.unionByName, [*parts, spark.createDataFrame(without, result)])


def _unfit_values(table: DataFrame, name: str, target_types: dict[str, str]) -> DataFrame:
    rules = {
        column: _unfit(F.col(f"`{column}`"), table.schema[column].dataType, target)
        for column, target in target_types.items()
    }
    columns = [(column, i) for i, column in enumerate(rules)]
    sums = table.agg(
        *[F.count_if(rules[column].get(rule, F.lit(False))).alias(f"{rule}_{i}") for column, i in columns for rule in FITS]
    )
    rows = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(target_types[column]).alias("target_type"),
            *[F.col(f"{rule}_{i}").alias(rule) for rule in FITS],
        )
        for column, i in columns
    ]
    return sums.select(F.inline(F.array(*rows)))


def _unfit(value: Column, held: T.DataType, target: str) -> dict[str, Column]:
    """The rules that apply to a column of type ``held`` under a target column type."""
    kind, _, digits = re.fullmatch(r"(\w+)(\((\d+)\))?.*", target.lower()).groups()
    rules = {}
    if kind in ("timestamp", "datetime") and isinstance(held, TIMESTAMP_TYPES):
        kept = F.lit(Decimal(f"{Decimal(1).scaleb(-int(digits or 0)):f}"))
        rules["fraction_lost"] = F.extract(F.lit("SECOND"), value) % kept != 0
        if kind == "timestamp":
            zone = " UTC" if isinstance(held, T.TimestampType) else ""
            first, last = (F.lit(t + zone).cast(held) for t in (FIRST_TIMESTAMP, LAST_TIMESTAMP))
            rules["out_of_range"] = (value < first) | (value > last)
    if kind in ("text", "blob") and isinstance(held, (T.StringType, T.BinaryType)):
        rules["too_long"] = F.octet_length(value) > TEXT_BYTES
    if kind == "text" and isinstance(held, T.StringType):
        rules["bad_characters"] = value.rlike(r"[\x{10000}-\x{10FFFF}]")
    return rules


def check_target_constraints(
    spark: SparkSession, dst: Endpoint, columns: DataFrame, schema: str, offending: str
) -> DataFrame:
    """Per constraint that the catalog states for ``schema``: copied rows that break it.

    ``kind`` is ``not_null``, ``primary_key`` (a NULL in the key, or a key that several rows
    share), ``max_length`` (characters) or ``enum``.  The rows are written to
    ``<offending>/<table>`` (Parquet) with the ``kind`` and ``column_name`` of the constraint;
    one that breaks several is written for each.  ``violations`` is null where the target lacks
    the table or a column of the constraint."""
    listed = columns.where(F.col("table_schema") == schema).distinct().collect()
    tables: dict[str, list] = {}
    for row in sorted(listed, key=lambda r: (r.table_name, r.ordinal_position)):
        tables.setdefault(row.table_name, []).append(row)
    stated, counts = [], []
    for name, rows in tables.items():
        copy = dst.read(spark, name) if dst.exists(spark, name) else None
        constraints = [(kind, names) for kind, names, _ in _constraints(rows)]
        held = [copy is not None and set(names) <= set(copy.columns) for _, names in constraints]
        stated += [(name, ",".join(names), kind, ok) for (kind, names), ok in zip(constraints, held)]
        if any(held):
            checked = [c for c, ok in zip(_constraints(rows), held) if ok]
            _offending_rows(copy, checked).write.mode("errorifexists").parquet(f"{offending}/{name}")
            broken = spark.read.parquet(f"{offending}/{name}").groupBy("kind", "column_name").count()
            counts.append(broken.select(F.lit(name).alias("table_name"), "column_name", "kind", "count"))
    key = ["table_name", "column_name", "kind"]
    known = spark.createDataFrame(stated, "table_name string, column_name string, kind string, held boolean")
    none = spark.createDataFrame([], "table_name string, column_name string, kind string, count long")
    found = reduce(DataFrame.unionByName, counts, none)
    return known.join(found, key, "left").select(
        *key, F.when(F.col("held"), F.coalesce("count", F.lit(0).cast("long"))).alias("violations")
    )


def _constraints(rows: list) -> list[tuple[str, list[str], Column | None]]:
    """Kind, columns and the condition of rows that break it (none for a key) of one table."""
    stated = []
    for row in rows:
        value = F.col(f"`{row.column_name}`")
        if row.is_nullable == "NO":
            stated.append(("not_null", [row.column_name], value.isNull()))
        if row.data_type in ("char", "varchar") and row.character_maximum_length is not None:
            stated.append(("max_length", [row.column_name], F.char_length(value) > row.character_maximum_length))
        if row.data_type == "enum":
            allowed = [text.replace("''", "'") for text in re.findall(r"'((?:[^']|'')*)'", row.column_type)]
            stated.append(("enum", [row.column_name], ~value.isin(allowed)))
    key = [row.column_name for row in rows if row.column_key == "PRI"]
    return [*stated, ("primary_key", key, None)] if key else stated


def _offending_rows(table: DataFrame, constraints: list) -> DataFrame:
    """``kind``, ``column_name`` and the whole ``row`` for each constraint a row breaks."""
    parts = []
    simple = [
        F.when(broken, F.struct(F.lit(kind).alias("kind"), F.lit(names[0]).alias("column_name")))
        for kind, names, broken in constraints
        if broken is not None
    ]
    if simple:
        marked = table.select(F.explode(F.array_compact(F.array(*simple))).alias("broken"), F.struct("*").alias("row"))
        parts.append(marked.select("broken.*", "row"))
    for kind, names, broken in constraints:
        if broken is None:
            values = [F.col(f"`{name}`") for name in names]
            incomplete = reduce(Column.__or__, [value.isNull() for value in values])
            repeated = table.where(~incomplete).groupBy(*values).count().where("count > 1").drop("count")
            rows = table.where(incomplete).unionByName(table.join(repeated, names, "left_semi"))
            parts.append(rows.select(F.lit(kind).alias("kind"), F.lit(",".join(names)).alias("column_name"), F.struct("*").alias("row")))
    return reduce(DataFrame.unionByName, parts)
