"""Why copied values differ: the conversions that a target or a copy tool commonly applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemaward.functions.values import TIMESTAMP_TYPES, column, round_to_second

#: White space at either end of a text. The look-behind keeps long inner runs from being
#: tried at each of their characters.
END_SPACES = r"(?U)\A\s+|(?<!\s)\s+\z"
#: Characters outside the Basic Multilingual Plane, which some targets store as "?".
WIDE_CHARACTERS = r"[\x{10000}-\x{10FFFF}]"


def explain_copy_drift(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``(column_name, cause, rows)``: differing pairs of rows by column and conversion.

    Rows pair by ``key`` where each side has exactly one row with it. Values are compared as
    typed values. The cause is the first that explains the target's value: ``null`` (one side
    is NULL), ``seconds`` (rounded to whole seconds, an exact half either way), ``characters``
    (wide characters became ``?``), ``spaces`` (white space at the ends), ``case``, or
    ``other``. Both tables have the same columns; those of the target are found by name."""
    names = source.columns
    pairs = _single_rows(source, names, key, "s").join(_single_rows(target, names, key, "t"), "key")
    causes = [
        F.struct(F.lit(f.name).alias("column_name"), _cause(F.col(f"s.c{i}"), F.col(f"t.c{i}"), f.dataType).alias("cause"))
        for i, f in enumerate(source.schema.fields)
    ]
    found = pairs.select(F.explode(F.filter(F.array(*causes), lambda c: c["cause"].isNotNull())).alias("found"))
    return found.groupBy("found.column_name", "found.cause").agg(F.count(F.lit(1)).alias("rows"))


def _single_rows(df: DataFrame, names: list[str], key: str, side: str) -> DataFrame:
    """Rows whose key no other row has, as one struct; a repeated key keeps one row per task."""
    row = F.struct(*[column(name).alias(f"c{i}") for i, name in enumerate(names)])
    rows = df.where(column(key).isNotNull()).select(column(key).alias("key"), row.alias("row"))
    return rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.first("row").alias(side)).where("n = 1").drop("n")


def _cause(old: Column, new: Column, kind: T.DataType) -> Column:
    cause = F.when(old.eqNullSafe(new), F.lit(None).cast("string")).when(old.isNull() | new.isNull(), "null")
    if isinstance(kind, TIMESTAMP_TYPES):
        cause = cause.when((new == round_to_second(old, "down")) | (new == round_to_second(old, "up")), "seconds")
    if isinstance(kind, T.StringType):
        cause = (
            cause.when(F.regexp_replace(old, WIDE_CHARACTERS, "?") == new, "characters")
            .when(F.regexp_replace(old, END_SPACES, "") == F.regexp_replace(new, END_SPACES, ""), "spaces")
            .when(F.lower(old) == F.lower(new), "case")
        )
    return cause.otherwise("other")
