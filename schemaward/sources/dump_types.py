"""Text dumps whose fields are not known: find their types, then load them.

Every value is tested against all types at once, and the counts of fitting values are added up
per field, so one pass over the dump in any order gives the types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A text field may hold a few bad values and still count as a field of the type.
FITTING_PERCENT = 98
# Stands for an escaped backslash while a line is split; no text may hold this code point.
BACKSLASH = "\uffff"


def _whole(value: Column, kind: str) -> Column:
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value).try_cast("decimal(38,0)").try_cast(kind)


def _point(value: Column, pattern: str, kind: str) -> Column:
    return F.when(value.rlike(pattern), value).try_cast(kind)


def _seconds(value: Column) -> Column:
    """A signed time of up to 999 hours in seconds."""
    parts = F.split(F.ltrim(value, F.lit("-")), ":")
    total = sum(F.get(parts, F.lit(i)).try_cast("long") * unit for i, unit in enumerate((3600, 60, 1)))
    valid = value.rlike(r"\A-?[0-9]{2,3}:[0-5][0-9]:[0-5][0-9]\z")
    return F.when(valid, F.when(value.startswith("-"), -total).otherwise(total))


#: Types in the order in which they are tried, with the reading of a text as each.
READINGS = {
    "int": lambda v: _whole(v, "int"),
    "bigint": lambda v: _whole(v, "bigint"),
    "decimal(20,0)": lambda v: _whole(v, "decimal(20,0)"),
    "date": lambda v: _point(v, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
    "timestamp": lambda v: _point(
        v, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z", "timestamp_ntz"
    ),
    "time": _seconds,
    "string": lambda v: v,
}


def split_fields(line: Column) -> Column:
    """The fields of a line as texts, ``\\N`` as NULL; NULL for a line that ends inside an escape.

    Tabs separate fields. After a backslash, ``t``, ``n`` and ``0`` stand for tab, new line and
    NUL, other characters for themselves."""
    paired = F.replace(line, F.lit("\\\\"), F.lit("\\" + BACKSLASH))
    fields = F.transform(F.split(paired, r"(?<!\\)\t", -1), _unescaped)
    return F.when(~paired.endswith("\\"), fields)


def _unescaped(field: Column) -> Column:
    text = field
    for letter, character in {"t": "\t", "n": "\n", "0": "\0"}.items():
        text = F.replace(text, F.lit("\\" + letter), F.lit(character))
    text = F.regexp_replace(text, rf"(?s)\\([^{BACKSLASH}])", "$1")
    return F.when(field != r"\N", F.replace(text, F.lit("\\" + BACKSLASH), F.lit("\\")))


def infer_dump_types(lines: DataFrame) -> DataFrame:
    """``(position, type, values, nulls, misfits)`` of each field of a dump with a column ``line``.

    A field has the first type of ``READINGS`` that 98 % of its values fit; with NULLs alone it
    is a string. ``misfits`` counts the values that do not fit. Lines that end inside an escape
    or have another number of fields than most (at a tie the greater number) do not count."""
    fields = lines.select(split_fields(F.col("line")).alias("fields")).where("fields is not null")
    cells = fields.select(F.size("fields").alias("width"), F.posexplode("fields").alias("position", "value"))
    value = F.col("value")
    counts = cells.groupBy("width", "position").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("value").alias("values"),
        *[F.count(read(value)).alias(kind) for kind, read in READINGS.items()],
    )
    usual = counts.where("position = 0").agg(F.max(F.struct("lines", "width"))["width"].alias("width"))
    kind = F.coalesce(
        F.when(F.col("values") == 0, F.lit("string")),
        *[F.when(F.col(f"`{k}`") * 100 >= F.col("values") * FITTING_PERCENT, F.lit(k)) for k in READINGS],
    )
    fitting = F.coalesce(*[F.when(F.col("type") == k, F.col(f"`{k}`")) for k in READINGS])
    return counts.join(F.broadcast(usual), "width").withColumn("type", kind).select(
        (F.col("position") + 1).alias("position"),
        "type",
        "values",
        (F.col("lines") - F.col("values")).alias("nulls"),
        (F.col("values") - fitting).alias("misfits"),
    )


def load_inferred(lines: DataFrame, types: list[str], target: str, quarantine: str) -> None:
    """Write the dump as a Parquet table with the columns ``field_1``, ``field_2``, ... of ``types``.

    Times become signed seconds. Lines that do not fit, NULL lines too, are written to
    ``quarantine`` with all their columns unchanged. Both folders must be new."""
    fields = split_fields(F.col("line"))
    split = lines.select(F.struct("*").alias("record"), fields.alias("fields"))
    texts = [F.get("fields", F.lit(i)) for i in range(len(types))]
    typed = [READINGS[kind](text) for kind, text in zip(types, texts)]
    fits = F.coalesce(F.size("fields") == len(types), F.lit(False))
    for text, value in zip(texts, typed):
        fits = fits & (text.isNull() | value.isNotNull())
    split.where(fits).select(*[v.alias(f"field_{i}") for i, v in enumerate(typed, 1)]).write.parquet(target)
    split.where(~fits).select("record.*").write.parquet(quarantine)
