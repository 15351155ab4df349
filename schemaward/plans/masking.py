"""Copies of a table for test systems, with personal values replaced.

Each value is replaced by a keyed digest of itself, so equal values stay equal, different ones
stay different, and nobody without the secret can tell which value a replacement stands for."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemaward.functions.values import column
from schemaward.sources.endpoints import Endpoint, copy_table, refuse_overwriting_sources

#: Bytes of a digest that make up a replacement: enough to keep 10^12 values apart.
LENGTH = 16


def masked_copy(
    spark: SparkSession, src: Endpoint, dst: Endpoint, table: str, columns: list[str], secret: str
) -> DataFrame:
    """Copy ``table`` to ``dst`` with the text and binary ``columns`` replaced, and read it back.

    Every value but NULL, empty ones included, becomes one that occurs nowhere in its source
    column. The same secret gives the same replacements in every column, table and run, so
    replaced columns can still be joined. (Should a replacement already occur in its source
    column, all columns of this copy get others.) Other columns stay as they are.

    Neither the secret nor a list of replacements is stored with the copy. Spark's plans and
    event logs show a key derived from the secret; protect them as you would the source."""
    refuse_overwriting_sources(src, dst, [table])
    rows = src.read(spark, table)
    attempt = 0
    while columns and not _all_new(rows, columns, secret, attempt):
        attempt += 1
    masks = {name: replacement(rows, name, secret, attempt) for name in columns}
    return copy_table(spark, rows.select(*[masks.get(c, column(c)).alias(c) for c in rows.columns]), src, dst, table)


def replacement(rows: DataFrame, name: str, secret: str, attempt: int = 0) -> Column:
    """The keyed digest (HMAC with SHA-256) of a column's values, in the column's type."""
    kind = rows.schema[name].dataType
    if not isinstance(kind, (T.StringType, T.BinaryType)):
        raise ValueError(f"column {name!r} is neither text nor binary")
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.lit(str(attempt).encode() + b":"), column(name).cast("binary"))
    digest = F.substring(F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256), 1, 2 * LENGTH)
    return digest if isinstance(kind, T.StringType) else F.unhex(digest)


def _all_new(rows: DataFrame, columns: list[str], secret: str, attempt: int) -> bool:
    """Whether no replacement occurs in its source column.

    Only values as long as a replacement can be one, so few texts are compared."""
    found = []
    for name in columns:
        size = 2 * LENGTH if isinstance(rows.schema[name].dataType, T.StringType) else LENGTH
        alike = rows.select(column(name).alias("value")).where(F.length("value") == size).distinct()
        masks = rows.select(replacement(rows, name, secret, attempt).alias("value")).distinct()
        found.append(alike.join(masks, "value", "left_semi").select(F.lit(name)))
    return reduce(DataFrame.union, found).isEmpty()
