"""Row payloads and fingerprints used to compare tables as multisets of rows.

``strict`` mode compares every column by name.  Each value becomes one piece,
``N`` for NULL or ``<characters>:<strict text>`` otherwise, so that ``("ab","c")``
and ``("a","bc")`` differ and NULL differs from the text ``null``.  The
fingerprint is the SHA-256 digest of the UTF-8 payload.

``compat`` mode reproduces the legacy check: columns 2 to n-1 by position,
joined without separator in Java's text forms, hashed with a 64-bit polynomial
(base 131 over UTF-16 code units).  It is weak by design (see the README).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemaward.functions.values import (
    FLOAT_TYPES,
    NULL_TEXT,
    TIMESTAMP_TYPES,
    column,
    normalize_float,
    render_strict,
    round_to_second,
)

ROW_ID = "row_id"


def compared_columns(df: DataFrame, mode: str = "strict") -> list[str]:
    """Columns that take part in the comparison: all of them (strict) or the
    positional window 2..n-1 (compat)."""
    names = df.columns
    if mode == "strict":
        return list(names)
    if mode == "compat":
        return list(names[1:-1])
    raise ValueError(f"unknown comparison mode {mode!r}")


def comparison_projection(df: DataFrame, mode: str = "compat") -> DataFrame:
    """Row id (first column as text) followed by the compared values, unchanged."""
    first = df.columns[0]
    return df.select(
        column(first).cast("string").alias(ROW_ID),
        *[column(c) for c in compared_columns(df, mode)],
    )


def _text(c: str, dtype: T.DataType, mode: str, tie: str) -> Column:
    """One value's text in the payload: strict text (NULL stays NULL) or Java's form
    (NULL as ``null``).  Timestamps are rounded to whole seconds first."""
    value = column(c)
    if mode == "strict":
        if isinstance(dtype, TIMESTAMP_TYPES):
            value = round_to_second(value, tie)
        return render_strict(value, dtype)
    if isinstance(dtype, TIMESTAMP_TYPES):
        # The plain text of the stored time: formatting would go through the session's zone.
        text = F.regexp_replace(round_to_second(value, tie).cast("string"), " ", "T")
        text = F.regexp_replace(text, r"(T\d\d:\d\d):00$", "$1")
    elif isinstance(dtype, FLOAT_TYPES):
        text = normalize_float(value, dtype).cast("string")
    else:
        text = render_strict(value, dtype)
    return F.coalesce(text, F.lit(NULL_TEXT))


def texts_frame(df: DataFrame, mode: str = "strict", tie: str = "down", columns=None, keep=()) -> DataFrame:
    """``keep`` columns plus ``_t0 .. _tn``, the payload text of each compared column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(columns) if columns is not None else compared_columns(df, mode)
    return df.select(*keep, *[_text(c, types[c], mode, tie).alias(f"_t{i}") for i, c in enumerate(cols)])


def payload_frame(
    df: DataFrame, mode: str = "strict", tie: str = "down", columns=None, keep=(), keep_texts: bool = False
) -> DataFrame:
    """``keep`` columns plus ``_payload`` (and the ``_t<i>`` texts with ``keep_texts``).

    Built in two projections, texts first, so each text expression is evaluated
    once even though the payload refers to it twice."""
    cols = list(columns) if columns is not None else compared_columns(df, mode)
    texts = texts_frame(df, mode, tie, cols, keep)
    names = [f"_t{i}" for i in range(len(cols))]
    if mode == "strict":
        pieces = [
            F.when(F.col(n).isNull(), F.lit("N")).otherwise(
                F.concat(F.char_length(F.col(n)).cast("string"), F.lit(":"), F.col(n))
            )
            for n in names
        ]
    else:
        pieces = [F.col(n) for n in names]
    payload = F.concat(*pieces) if pieces else F.lit("")
    kept = [F.col(c) for c in texts.columns if not c.startswith("_t")]
    return texts.select(*kept, *(names if keep_texts else []), payload.alias("_payload"))


def row_serialize(df: DataFrame, mode: str = "strict", tie: str = "down") -> DataFrame:
    """``row_id`` (first column as text) and the row's payload."""
    first = df.columns[0]
    p = payload_frame(df, mode, tie, keep=[column(first).cast("string").alias(ROW_ID)])
    return p.select(ROW_ID, F.col("_payload").alias("payload"))


def sha256_digest(payload: Column) -> Column:
    """32-byte SHA-256 digest of the UTF-8 payload (binary; cheaper to shuffle than hex).

    Declared as never null, else each join by it would first compute it once more to leave
    out nulls."""
    return F.coalesce(F.unhex(F.sha2(payload, 256)), F.lit(b""))


def digest_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


@F.pandas_udf(T.LongType())
def polynomial_hash(payload: pd.Series) -> pd.Series:
    """h = h * 131 + u over the UTF-16 code units u, from 0, wrapping at 64 bits,
    then the absolute value (the minimum long stays negative).

    Vectorised per Arrow batch as the closed form sum(u_i * 131^(n-1-i)) mod 2^64:
    all code units of the batch form one array and ``np.add.reduceat`` sums each
    row's terms; unsigned 64-bit arithmetic wraps exactly like Java's long.
    """
    slices = _bounded_slices(payload, HASHED_UNITS)
    return pd.concat([_hash_slice(part) for part in slices]) if slices else pd.Series([], dtype="int64")


# Characters hashed at once; each takes about 40 bytes on the way.
HASHED_UNITS = 1_000_000


def _bounded_slices(payload: pd.Series, most: int) -> list[pd.Series]:
    """Consecutive rows of at most ``most`` characters together, or one longer row."""
    slices, start, size = [], 0, 0
    for i, text in enumerate(payload):
        if size and size + len(text) > most:
            slices.append(payload.iloc[start:i])
            start, size = i, 0
        size += len(text)
    return [*slices, payload.iloc[start:]] if len(payload) else []


def _hash_slice(payload: pd.Series) -> pd.Series:
    units = [np.frombuffer(s.encode("utf-16-le"), dtype="<u2") for s in payload]
    lengths = np.fromiter((len(u) for u in units), dtype=np.int64, count=len(units))
    total = int(lengths.sum())
    out = np.zeros(len(units), dtype=np.uint64)
    if total:
        flat = np.concatenate(units).astype(np.uint64)
        longest = int(lengths.max())
        with np.errstate(over="ignore"):
            powers = np.ones(longest, dtype=np.uint64)
            powers[1:] = np.cumprod(np.full(longest - 1, 131, dtype=np.uint64))
            starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            row_of = np.repeat(np.arange(len(units)), lengths)
            exponent = (starts[row_of] + lengths[row_of] - 1) - np.arange(total)
            terms = flat * powers[exponent]
            nonempty = lengths > 0
            out[nonempty] = np.add.reduceat(terms, starts[nonempty])
    signed = out.view(np.int64)
    minimum = np.iinfo(np.int64).min
    return pd.Series(np.where(signed == minimum, signed, np.abs(signed)), payload.index, dtype="int64")


def fingerprint_frame(
    df: DataFrame, mode: str = "strict", tie: str = "down", columns=None, keep=(), keep_texts: bool = False
) -> DataFrame:
    """``keep`` columns plus ``_fp``: a 32-byte SHA-256 digest (strict) or the 64-bit
    polynomial (compat) of the row's payload."""
    p = payload_frame(df, mode, tie, columns, keep, keep_texts)
    fp = sha256_digest(F.col("_payload")) if mode == "strict" else polynomial_hash(F.col("_payload"))
    return p.select(*[c for c in p.columns if c != "_payload"], fp.alias("_fp"))


def row_fingerprint(df: DataFrame, mode: str = "strict", tie: str = "down") -> DataFrame:
    """``row_id`` and ``fingerprint``: SHA-256 hex (strict) or the 64-bit polynomial (compat)."""
    first = df.columns[0]
    f = fingerprint_frame(df, mode, tie, keep=[column(first).cast("string").alias(ROW_ID)])
    fp = digest_hex(F.col("_fp")) if mode == "strict" else F.col("_fp")
    return f.select(ROW_ID, fp.alias("fingerprint"))
