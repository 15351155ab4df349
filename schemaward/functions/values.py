"""Column expressions for text forms, timestamp rounding and stored-value parsing.

Every function here returns a ``Column`` built from Spark's built-in functions, so it
runs inside whole-stage code generation on the executors.  Nothing is evaluated
row by row in Python.

Two text forms exist:

* **strict** - the form used for new histograms and row fingerprints.  It is
  injective on typed values: two values get the same text exactly when Spark
  groups them together (``0.0`` and ``-0.0`` share a text, as do all NaNs).
* **compat** - the form the legacy profiler printed: NULL as the text ``null``
  and timestamps always with a fraction (``.0`` for whole seconds).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The marker that stands for SQL NULL in compat-format histogram documents.
NULL_TEXT = "null"

TIMESTAMP_TYPES = (T.TimestampNTZType, T.TimestampType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _col(c: Column | str) -> Column:
    return column(c) if isinstance(c, str) else c


def normalize_float(c: Column | str, dtype: T.DataType) -> Column:
    """Map ``-0.0`` to ``0.0`` so both zeros print and hash alike, as Spark groups them."""
    c = _col(c)
    return F.when(c == F.lit(0).cast(dtype), F.lit(0).cast(dtype)).otherwise(c)


def utc_text(c: Column | str) -> Column:
    """A point in time written in UTC with a closing ``Z``.

    Local time would give two points the same text when clocks are set back."""
    seconds = (F.unix_micros(_col(c)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    zero = F.lit(0)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.concat((epoch + F.make_dt_interval(zero, zero, zero, seconds)).cast("string"), F.lit("Z"))


def render_strict(c: Column | str, dtype: T.DataType) -> Column:
    """Strict text form of a value of type ``dtype``; NULL stays NULL.

    Integers in plain digits, decimals with their scale, dates ``YYYY-MM-DD``,
    timestamps ``YYYY-MM-DD HH:MM:SS[.fraction]`` without trailing zeros, those that name a
    point in time in UTC and with a ``Z`` at the end, booleans
    ``true``/``false``, floats in shortest round-trip form, binary as upper-case hex,
    nested values as JSON, strings unchanged.
    """
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, FLOAT_TYPES):
        return normalize_float(c, dtype).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.MapType):
        return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(c))))
    return c.cast("string")


def render_compat(c: Column | str, dtype: T.DataType) -> Column:
    """Text form of the legacy profiler: NULL as ``null``, timestamps with a fraction."""
    c = _col(c)
    if isinstance(dtype, TIMESTAMP_TYPES):
        text = c.cast("string")
        text = F.when(F.instr(text, ".") == 0, F.concat(text, F.lit(".0"))).otherwise(text)
    else:
        text = render_strict(c, dtype)
    return F.coalesce(text, F.lit(NULL_TEXT))


def render(c: Column | str, dtype: T.DataType, mode: str = "strict") -> Column:
    if mode == "strict":
        return render_strict(c, dtype)
    if mode == "compat":
        return render_compat(c, dtype)
    raise ValueError(f"unknown text mode {mode!r}")


def render_values(df, mode: str = "strict"):
    """Every column of ``df`` as text in the given form, one output row per row."""
    return df.select(*[render(f.name, f.dataType, mode).alias(f.name) for f in df.schema.fields])


# ---------------------------------------------------------------------------
# Timestamp rounding
# ---------------------------------------------------------------------------

_TIE_SHIFT = {"down": "0.499999", "up": "0.500000"}


def round_to_second(c: Column | str, tie: str = "down") -> Column:
    """Round a timestamp to whole seconds; ``tie`` decides an exact half second.

    Shift by just under (``down``) or exactly (``up``) half a second, then drop the
    fraction.  Only day-time interval arithmetic is used, so the result is the same
    in every session time zone and carries into the next minute, day or year.
    """
    c = _col(c)
    if tie == "none":
        return c
    if tie not in _TIE_SHIFT:
        raise ValueError(f"unknown tie rule {tie!r}")
    shifted = c + F.expr(f"INTERVAL '{_TIE_SHIFT[tie]}' SECOND")
    seconds = F.date_part(F.lit("SECOND"), shifted)
    fraction = seconds - F.floor(seconds)
    return shifted - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def round_timestamps(df, tie: str = "down"):
    """Round every timestamp column of ``df`` to whole seconds; other columns unchanged."""
    return df.select(
        *[
            round_to_second(f.name, tie).alias(f.name)
            if isinstance(f.dataType, TIMESTAMP_TYPES)
            else column(f.name)
            for f in df.schema.fields
        ]
    )


def microsecond_fraction(c: Column | str) -> Column:
    """Microseconds past the whole second of a timestamp (0 to 999,999)."""
    seconds = F.date_part(F.lit("SECOND"), _col(c))
    return ((seconds - F.floor(seconds)) * 1_000_000).cast("long")


# ---------------------------------------------------------------------------
# Parsing stored value texts back to typed values
# ---------------------------------------------------------------------------

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_FLOAT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_FLOAT_SPECIAL = ("NaN", "Infinity", "+Infinity", "-Infinity")
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})?"
_HEX = r"^([0-9a-fA-F]{2})*\z"


def parse_typed(text: Column | str, dtype: T.DataType) -> Column:
    """Parse a stored value text as a value of ``dtype``; NULL when it does not parse.

    Integers are an optional sign and digits; decimals a number, an exponent allowed, taken
    at the column's scale; floats decimal text read at their own precision; dates
    ``YYYY-MM-DD``; timestamps ``YYYY-MM-DD HH:MM:SS`` with up to six fraction
    digits and, for points in time, ``Z`` or an offset (without one, the session's time
    zone); booleans ``true``/``false`` in any case or ``1``/``0``; binary an even
    number of hex digits; strings unchanged.  The ``null`` marker is not handled
    here; see :func:`parse_status`.
    """
    t = _col(text)
    if isinstance(dtype, T.StringType):
        return t
    if isinstance(dtype, INTEGRAL_TYPES):
        return F.when(t.rlike(_INTEGER), t.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(t.rlike(_DECIMAL), t.try_cast(dtype))
    if isinstance(dtype, FLOAT_TYPES):
        ok = t.rlike(_FLOAT) | t.isin(*_FLOAT_SPECIAL)
        return F.when(ok, normalize_float(t.try_cast(dtype), dtype))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(t)
        return F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False))
    if isinstance(dtype, T.DateType):
        return F.when(t.rlike(_DATE), t.try_cast("date"))
    if isinstance(dtype, TIMESTAMP_TYPES):
        zoned = isinstance(dtype, T.TimestampType)
        return F.when(t.rlike(_TIMESTAMP.replace(r"\z", rf"{_ZONE}\z") if zoned else _TIMESTAMP), t.try_cast(dtype))
    if isinstance(dtype, T.BinaryType):
        return F.when(t.rlike(_HEX), F.unhex(t))
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.from_json(t, dtype)
    raise TypeError(f"no parser for {dtype.simpleString()}")


def is_null_marker(text: Column | str, text_format: Column | str | None = None) -> Column:
    """True where a stored entry stands for SQL NULL.

    A real NULL always does.  The text ``null`` does in compat-format documents
    (and in documents that do not say their format), never in strict ones.
    """
    t = _col(text)
    if text_format is None:
        return t.isNull() | (t == F.lit(NULL_TEXT))
    fmt = _col(text_format)
    compat = fmt.isNull() | (fmt != F.lit("strict"))
    return t.isNull() | (compat & (t == F.lit(NULL_TEXT)))


def parse_status(text: Column | str, dtype: T.DataType, text_format=None) -> Column:
    """``null``, ``ok`` or ``unparsable`` for a stored value text of a ``dtype`` column."""
    return (
        F.when(is_null_marker(text, text_format), F.lit("null"))
        .when(parse_typed(text, dtype).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("unparsable"))
    )


def canonical_key(text: Column | str, dtype: T.DataType, text_format=None) -> Column:
    """Join key of a stored text: ``N`` for the NULL marker, ``V`` + strict text for a
    parsable value, NULL (matches nothing) for an unparsable text.

    Because the strict text form is injective on typed values, two keys are equal
    exactly when the typed values are equal.
    """
    parsed = render_strict(parse_typed(text, dtype), dtype)
    return F.when(is_null_marker(text, text_format), F.lit("N")).otherwise(
        F.concat(F.lit("V"), parsed)
    )


def value_key(c: Column | str, dtype: T.DataType) -> Column:
    """Join key of a typed source value, matching :func:`canonical_key`."""
    text = render_strict(c, dtype)
    return F.when(_col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), text))


def strict_key_of_text(strict_text: Column | str) -> Column:
    """Join key of an already rendered strict text (NULL for the NULL group)."""
    t = _col(strict_text)
    return F.when(t.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), t))


# ---------------------------------------------------------------------------
# Database type names
# ---------------------------------------------------------------------------

# Database type names of the column catalog and the Spark type each maps to.
_DB_TYPES = {
    "tinyint": T.IntegerType(),
    "smallint": T.IntegerType(),
    "mediumint": T.IntegerType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "real": T.DoubleType(),
    "year": T.IntegerType(),
    "time": T.StringType(),
    "date": T.DateType(),
    "datetime": T.TimestampNTZType(),
    "timestamp": T.TimestampNTZType(),
    "bit": T.BooleanType(),
    "boolean": T.BooleanType(),
    "char": T.StringType(),
    "varchar": T.StringType(),
    "enum": T.StringType(),
    "set": T.StringType(),
    "text": T.StringType(),
    "tinytext": T.StringType(),
    "mediumtext": T.StringType(),
    "longtext": T.StringType(),
    "json": T.StringType(),
    "binary": T.BinaryType(),
    "varbinary": T.BinaryType(),
    "blob": T.BinaryType(),
    "tinyblob": T.BinaryType(),
    "mediumblob": T.BinaryType(),
    "longblob": T.BinaryType(),
}


# Unsigned types whose values can exceed the signed type of the same width.
_UNSIGNED = {"int": T.LongType(), "integer": T.LongType(), "bigint": T.DecimalType(20, 0)}


def spark_type_of(data_type: str, column_type: str | None = None) -> T.DataType:
    """Spark type for a database type name; ``decimal`` takes precision and scale from
    the full column type such as ``decimal(12,2)``, which also says whether an integer is
    unsigned.  A ``time`` is a duration that can exceed a day and stays text."""
    name = data_type.strip().lower()
    if name in ("decimal", "numeric"):
        import re

        m = re.search(r"\((\d+)\s*,\s*(\d+)\)", column_type or "")
        if m:
            return T.DecimalType(int(m.group(1)), int(m.group(2)))
        return T.DecimalType(10, 0)
    unsigned = "unsigned" in f"{name} {column_type or ''}".lower()
    name = name.removesuffix(" unsigned")
    if unsigned and name in _UNSIGNED:
        return _UNSIGNED[name]
    if name not in _DB_TYPES:
        raise TypeError(f"unknown database type {data_type!r}")
    return _DB_TYPES[name]
