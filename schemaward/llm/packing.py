"""Packing of documents into fixed-length training sequences, similar ones together.

Every document gets a key on a Hilbert curve through the space of its tokens.  Documents
are laid end to end in the order of their keys and the line is cut every
``sequence_length`` tokens, so that a sequence holds neighbours on the curve and only the
very last one can need padding.

Token ids are computed once and written beside the keys.  The layout is worked out on
rows of a few numbers: they are range-sorted by key, running totals within each range and
the totals of the ranges before it give each document's place.  Documents with equal keys
are ordered by a row number, so a large group of copies is split over many ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemaward.llm.curve import DocumentCurve
from schemaward.llm.token_table import STORED, document_tokens
from schemaward.session import write_intermediate

#: Tokens in a sequence.
SEQUENCE_LENGTH = 2048

def pack_documents(
    documents: DataFrame,
    vocabulary: Broadcast,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """One row per piece of a document that lies in one sequence.

    ``doc_id`` is the document's key, ``start`` its tokens before the piece, ``length``
    the piece's tokens, ``doc_tokens`` all of the document's with ``end_id``,
    ``sequence_id`` the sequence and ``offset`` the place in it, ``ids`` the token ids as
    little-endian 32-bit integers.  Every row of ``documents`` is packed: repeated rows
    each on their own, a null key as null, a null or empty text as the end id alone.  An
    empty table gives no pieces.  Other columns are ignored."""
    chosen = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    tokens = _tokenized(chosen, vocabulary, end_id)
    positions = _positions(tokens.select("row", "curve_key", "doc_tokens"))
    schema = T.StructType([chosen.schema["doc_id"]])
    for name in ("start", "length", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pieces(batch, sequence_length)

    return (
        tokens.join(positions, "row")
        .select("doc_id", "doc_tokens", "position", "ids")
        .mapInArrow(cut, schema.add("ids", "binary"))
    )


def _tokenized(documents: DataFrame, vocabulary: Broadcast, end_id: int) -> DataFrame:
    """Row number, document key, packed ids, their number and the curve key, written once."""

    @F.arrow_udf("ids binary, doc_tokens long, curve_key long")
    def tokenize(texts: pa.Array) -> pa.Array:
        encoder = document_tokens(vocabulary, end_id)
        curve = DocumentCurve(encoder.vocabulary_size)
        ids = [encoder.ids(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([x.tobytes() for x in ids], pa.binary()),
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array(curve.keys(ids)),
            ],
            names=["ids", "doc_tokens", "curve_key"],
        )

    return write_intermediate(
        documents.select("doc_id", tokenize("text").alias("made"))
        .select("doc_id", "made.*")
        .withColumn("row", F.monotonically_increasing_id())
    )


def _positions(documents: DataFrame) -> DataFrame:
    """Each row's number of tokens before it, over all documents in curve order."""
    ranges = write_intermediate(
        documents.repartitionByRange("curve_key", "row").withColumn("range", F.spark_partition_id())
    )
    # One row per partition of the range sort, however many documents there are.
    totals = ranges.groupBy("range").agg(F.sum("doc_tokens").alias("tokens"))
    before = totals.select(
        "range",
        (F.sum("tokens").over(Window.orderBy("range")) - F.col("tokens")).alias("before_range"),
    )
    within = Window.partitionBy("range").orderBy("curve_key", "row")
    running = ranges.select(
        "row", "range", (F.sum("doc_tokens").over(within) - F.col("doc_tokens")).alias("in_range")
    )
    return running.join(F.broadcast(before), "range").select(
        "row", (F.col("before_range") + F.col("in_range")).alias("position")
    )


def _pieces(documents: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Cut documents where their tokens cross from one sequence into the next."""
    doc_tokens = documents.column("doc_tokens").to_numpy()
    position = documents.column("position").to_numpy()
    first, last = position // length, (position + doc_tokens - 1) // length
    count = last - first + 1
    row = np.repeat(np.arange(len(count)), count)
    sequence = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
    begin = np.maximum(position[row], sequence * length)
    end = np.minimum((position + doc_tokens)[row], (sequence + 1) * length)
    start = begin - position[row]
    ids = [np.frombuffer(x.as_py(), STORED).astype("<u4") for x in documents.column("ids")]
    pieces = [ids[r][a : a + n].tobytes() for r, a, n in zip(row, start, end - begin)]
    made = {
        "doc_id": documents.column("doc_id").take(pa.array(row)),
        "start": start,
        "length": end - begin,
        "doc_tokens": doc_tokens[row],
        "sequence_id": sequence,
        "offset": begin - sequence * length,
        "ids": pa.array(pieces, pa.binary()),
    }
    return pa.RecordBatch.from_pydict(made)
