"""Nearest neighbours by inner product with one-bit codes.

Every vector is turned by one random rotation and kept as the signs of its coordinates, one
bit each, with two scalars.  The first scales the product of signs and a query to an unbiased
estimate of the inner product; the second, times the query's length, bounds its error.  A
search computes exact products for the best estimates first, and then for every vector whose
upper bound reaches the worst of those.

Vectors and queries are dealt into blocks of bounded size, and each block of queries meets
each block of vectors in a task of its own, which returns the nearest few per query.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors and queries that meet in one task, on average.
VECTOR_BLOCK, QUERY_BLOCK = 4_096, 1_024
#: Standard deviations of the estimate within which the true product is taken to lie.
CONFIDENCE = 3.0

CODES = "bits binary, scale double, slack double"
FOUND = "query_row long, query_id long, vec_id long, score double"


@lru_cache(maxsize=4)
def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    normal = np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    return np.linalg.qr(normal)[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, scale and slack of each row."""
    dimensions = vectors.shape[1]
    length = np.linalg.norm(vectors, axis=1)
    turned = vectors @ rotation(dimensions)
    agreement = np.abs(turned).sum(axis=1) / length / np.sqrt(dimensions)
    scale = length / agreement / np.sqrt(dimensions)
    spread = np.sqrt(np.maximum(0, 1 - agreement**2)) / agreement
    return np.packbits(turned > 0, axis=1), scale, length * spread / np.sqrt(max(1, dimensions - 1))


def code_column(vector: Column) -> Column:
    """One-bit codes of a column of finite, non-zero vectors of one length."""

    @F.arrow_udf(CODES)
    def compute(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct([("bits", pa.binary()), ("scale", pa.float64()), ("slack", pa.float64())]))
        bits, scale, slack = encode(_matrix(vectors))
        packed = pa.array([row.tobytes() for row in bits], pa.binary())
        return pa.StructArray.from_arrays([packed, pa.array(scale), pa.array(slack)], ["bits", "scale", "slack"])

    return compute(vector)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The rows with the largest inner products for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact product in
    double precision; equal scores go by the smaller key.  A query never finds its own row,
    but finds repeated rows of the same vector.  Vectors that are null, zero, of another
    length than most, or hold a null or non-finite component take no part.  With fewer rows
    than ``neighbours``, all are returned; an empty table gives none."""
    usable = vectors.select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("is_query")
    ).where(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )
    size = usable.agg(
        F.mode(F.size("vector")).alias("dimensions"), F.count("*").alias("rows"), F.count_if("is_query").alias("queries")
    ).first()
    vector_blocks = -(-size["rows"] // VECTOR_BLOCK) or 1
    query_blocks = -(-size["queries"] // QUERY_BLOCK) or 1
    rows = usable.where(F.size("vector") == F.lit(size["dimensions"])).withColumn(
        "row", F.monotonically_increasing_id()
    )
    queries = rows.where("is_query").select(
        F.pmod(F.hash("row"), F.lit(query_blocks)).alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))).alias("vector_block"),
        "row", "vec_id", "vector",
    )
    searched = rows.withColumn("code", code_column(F.col("vector"))).select(
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
        F.pmod(F.hash("row"), F.lit(vector_blocks)).alias("vector_block"),
        "row", "vec_id", "vector", "code.*",
    )
    blocks = ["query_block", "vector_block"]

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(asked, block, neighbours)

    found = queries.groupBy(*blocks).cogroup(searched.groupBy(*blocks)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of doubles from lists of one length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _search_block(asked: pa.Table, block: pa.Table, neighbours: int) -> pa.Table:
    """The nearest rows of one block for each query that was sent to it."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(asked) and len(block):
        queries, vectors = _matrix(asked["vector"]), _matrix(block["vector"])
        rows = block["row"].to_numpy()
        ids = block["vec_id"].to_numpy()
        packed = np.frombuffer(b"".join(block["bits"].to_pylist()), np.uint8).reshape(len(rows), -1)
        signs = np.unpackbits(packed, axis=1, count=vectors.shape[1]).astype(np.float32) * 2 - 1
        scale, slack = block["scale"].to_numpy(), block["slack"].to_numpy()
        turned = (queries @ rotation(vectors.shape[1])).astype(np.float32)
        for i, (row, query_id) in enumerate(zip(asked["row"].to_pylist(), asked["vec_id"].to_pylist())):
            query = queries[i]
            estimate = (signs @ turned[i]) * scale
            highest = estimate + CONFIDENCE * np.linalg.norm(query) * slack
            own = rows == row
            estimate[own] = highest[own] = -np.inf
            first = np.argpartition(-estimate, min(neighbours, len(rows)) - 1)[:neighbours]
            worst = (vectors[first] * query).sum(axis=1)[rows[first] != row].min(initial=np.inf)
            near = np.flatnonzero((highest >= worst - 1e-9) & ~own) if len(rows) > neighbours else np.flatnonzero(~own)
            scores = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:neighbours]
            n = len(best)
            found.append((np.full(n, row), np.full(n, query_id), ids[near][best], scores[best]))
    columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0)] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    names = ["query_row", "query_id", "vec_id", "score"]
    return pa.table([pa.array(x).cast(kind) for x, kind in zip(columns, kinds)], names)
