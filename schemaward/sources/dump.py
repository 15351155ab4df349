"""Load a table's text dump: one line per row, fields separated by tabs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field: anything but tabs and backslashes, and backslashes with the character they escape.
FIELD = r"([^\\\t]*+(?:\\.[^\\\t]*+)*+)"
# Characters that stand for others after a backslash; all others stand for themselves.
ESCAPED = {"t": "\t", "n": "\n", "0": "\0"}
# The longest time a database of this kind holds, 838:59:59, in seconds.
LONGEST_TIME = 3_020_399


def load_clock_dump(lines: DataFrame, quarantine: str) -> DataFrame:
    """Rows of the time-clock table from ``(record_no, line)``, with typed columns.

    Lines with another number of fields, a value outside its type or a lone backslash at the
    end are written unchanged to ``quarantine`` (Parquet, replaced) instead.  ``\\N`` alone in
    a field is NULL.  Times are returned as signed seconds."""
    names = ("entry_id", "badge_no", "work_year", "balance", "logged_at", "remark")
    pattern = r"(?s)^" + r"\t".join([FIELD] * len(names)) + r"\z"
    fields = lines.select(
        "record_no",
        "line",
        F.coalesce(F.col("line").rlike(pattern), F.lit(False)).alias("complete"),
        *[F.regexp_extract("line", pattern, i + 1).alias(name) for i, name in enumerate(names)],
    )
    texts = fields.select("record_no", "line", "complete", *[_unescaped(F.col(n)).alias(n) for n in names])
    typed = {
        "entry_id": _whole_number("entry_id", 2**64 - 1).cast("decimal(20,0)"),
        "badge_no": _whole_number("badge_no", 2**32 - 1).cast("long"),
        "work_year": F.when(F.col("work_year").rlike(r"^(0000|190[1-9]|19[1-9]\d|20\d\d|21[0-4]\d|215[0-5])\z"), F.col("work_year")).cast("int"),
        "balance": _seconds(F.col("balance")),
        "logged_at": F.when(
            F.col("logged_at").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"), F.col("logged_at")
        ).try_cast("timestamp_ntz"),
        "remark": F.col("remark"),
    }
    parsed = texts.select("record_no", "line", "complete", *names, F.struct(*[v.alias(k) for k, v in typed.items()]).alias("typed"))
    fits = F.col("complete")
    for name in names:
        fits = fits & (F.col(name).isNull() | F.col("typed")[name].isNotNull())
    parsed.where(~fits).select("record_no", "line").write.mode("overwrite").parquet(quarantine)
    return parsed.where(fits).select("record_no", "typed.*").withColumnRenamed("balance", "balance_seconds")


def _unescaped(field: Column) -> Column:
    """The text a field stands for; NULL for ``\\N``."""
    pieces = F.regexp_extract_all(field, F.lit(r"(?s)\\.|[^\\]+"), F.lit(0))

    def plain(piece: Column) -> Column:
        letter = F.substring(piece, 2, 1)
        other = letter
        for escape, character in ESCAPED.items():
            other = F.when(letter == escape, F.lit(character)).otherwise(other)
        return F.when(piece.startswith("\\"), other).otherwise(piece)

    return F.when(field != r"\N", F.array_join(F.transform(pieces, plain), ""))


def _whole_number(name: str, most: int) -> Column:
    number = F.when(F.col(name).rlike(r"^[0-9]+\z"), F.col(name)).try_cast("decimal(38,0)")
    return F.when(number <= F.lit(str(most)).cast("decimal(38,0)"), number)


def _seconds(time: Column) -> Column:
    parts = F.split(F.regexp_replace(time, "^-", ""), ":")
    valid = time.rlike(r"^-?\d{2,3}:[0-5]\d:[0-5]\d\z")
    hours, minutes, seconds = (F.when(valid, F.get(parts, F.lit(i))).cast("long") for i in range(3))
    total = hours * 3600 + minutes * 60 + seconds
    return F.when(total <= LONGEST_TIME, F.when(time.startswith("-"), -total).otherwise(total))
