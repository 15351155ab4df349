"""A Merkle tree over a dataset, with a proof for every row.

Each row is a leaf.  The leaves of a group, ordered by key, are joined two by two up to one
digest, and the groups' digests, ordered by group, in the same way up to the root.  Whoever
holds the root can check a single row with its proof.

Where a leaf stands follows from how many keys of its group are smaller.  Compressed bitmaps of
the keys answer that without sorting the rows: bits are counted up to the key within its bitmap,
and directories hold the counts before each bitmap.  Leaves then go into arrays by their place;
each task takes one array up several levels, so a few rounds reach the root of any dataset.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemaward.session import write_intermediate

#: Keys in one bitmap, and entries that one directory holds, as powers of two.
BITMAP_BITS = DIRECTORY_BITS = 16
#: Levels that one task reduces, so an array has 4,096 slots.
LEVELS = 12

NODES = "tree string, slot long, size long, key long, digest string"
PATHS = "tree string, slot long, key long, sides string, proof string, subroot string, root string"


def leaf_column(*columns: Column) -> Column:
    """The digest of a row: SHA-256 over its values, each with its length in front.

    A value is written as its number of UTF-8 bytes, a colon and its text, null as ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]),
        256,
    )


def prove_rows(leaves: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf") -> DataFrame:
    """Build the tree over ``leaves`` and give every row its proof.

    ``leaves`` has an integer key, a group and the hexadecimal digest of each row; its columns
    are returned as they are, in the struct ``row``, beside ``subroot``, the digest of the row's
    group, ``root``, and the proof from the leaf up: ``proof``, the digests beside the path, and
    ``sides``, one letter a level that says whether the one beside it is on its left (L), its
    right (R) or missing (-).

    Groups are ordered by the bytes of their text, null first.  Rows of a group that share a
    key are one leaf, with the smallest of their digests; the others' proofs do not lead to the
    root.  Rows without a key have no place in the tree and null for all of these.  An empty
    table gives no rows."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    rows = write_intermediate(
        leaves.select(
            F.struct("*").alias("row"), tree.alias("tree"), F.col(key).cast("long").alias("key"), F.col(leaf).alias("digest")
        )
    )
    tiers = _climb(_placed(rows.where("key is not null")))
    subroots = tiers.pop().withColumn("name", F.col("tree"))
    # One row per group.
    numbered = write_intermediate(
        subroots.select(
            "name",
            F.lit("").alias("tree"),
            (F.row_number().over(Window.orderBy("name")) - 1).cast("long").alias("slot"),
            F.count("*").over(Window.partitionBy()).alias("size"),
            F.lit(None).cast("long").alias("key"),
            "digest",
        )
    )
    upper = _climb(numbered.drop("name"))
    root = upper.pop().select(
        "tree", "slot", "key", F.lit("").alias("sides"), F.lit("").alias("proof"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
    )
    group_paths = (
        _descend(upper, root).drop("tree", "subroot").join(numbered.select("name", "slot", "digest"), "slot")
        .select(
            F.col("name").alias("tree"), F.lit(0).cast("long").alias("slot"), "key", "sides", "proof",
            F.col("digest").alias("subroot"), "root",
        )
    )
    proofs = _descend(tiers, group_paths).drop("slot")
    return rows.join(proofs, ["tree", "key"], "left").select("row", "subroot", "root", "sides", "proof")


def folded_root_column(leaf: Column, sides: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; null where one of them is missing."""

    @F.arrow_udf("string")
    def fold(leaves: pa.Array, all_sides: pa.Array, proofs: pa.Array) -> pa.Array:
        values = zip(*[column.cast(pa.binary()).to_pylist() for column in (leaves, all_sides, proofs)])
        return pa.array([None if None in value else _fold(*value).decode() for value in values], pa.string())

    return fold(leaf, sides, proof)


def _fold(digest: bytes, sides: bytes, proof: bytes) -> bytes:
    at = 0
    for side in sides:
        beside = b"" if side == ord("-") else proof[at : at + 64]
        at += len(beside)
        digest = _hash(beside + digest if side == ord("L") else digest + beside)
    return digest


def _hash(data: bytes) -> bytes:
    return hashlib.sha256(data).hexdigest().encode()


def _placed(rows: DataFrame) -> DataFrame:
    """Leaves (``NODES``) with their places among the keys of their groups."""
    part = F.shiftright("key", BITMAP_BITS)
    bitmaps = write_intermediate(
        rows.select("tree", "key")
        .mapInArrow(_bitmaps, "tree string, part long, bits binary")
        .groupBy("tree", "part")
        .applyInArrow(_merged, "tree string, part long, bits binary, n long")
    )
    before = _counts_before(bitmaps.select("tree", "part", "n"), -(-(64 - BITMAP_BITS) // DIRECTORY_BITS))
    sizes = bitmaps.groupBy("tree").agg(F.sum("n").alias("size"))
    directory = bitmaps.join(before, ["tree", "part"]).join(sizes, "tree")
    leaves = rows.groupBy("tree", "key").agg(F.min("digest").alias("digest"))

    def place(asked: pa.Table, found: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.table({name: [] for name in ("tree", "slot", "size", "key", "digest")}).cast(_NODE_SCHEMA)
        keys = asked["key"].to_numpy()
        ranks = found["before"][0].as_py() + _ranks(_unpacked(found["bits"][0].as_py()), keys % (1 << BITMAP_BITS))
        size = pa.array(np.full(len(keys), found["size"][0].as_py()))
        return pa.table([asked["tree"], pa.array(ranks), size, asked["key"], asked["digest"]], schema=_NODE_SCHEMA)

    return leaves.groupBy("tree", part).cogroup(directory.groupBy("tree", "part")).applyInArrow(place, NODES)


_NODE_SCHEMA = pa.schema(
    [("tree", pa.string()), ("slot", pa.int64()), ("size", pa.int64()), ("key", pa.int64()), ("digest", pa.string())]
)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each batch as one bitmap per tree and range of keys."""
    for batch in batches:
        trees = batch.column("tree").dictionary_encode()
        keys = batch.column("key").to_numpy()
        places = np.stack([trees.indices.to_numpy(), keys >> BITMAP_BITS])
        groups, member = np.unique(places, axis=1, return_inverse=True)
        order = np.argsort(member, kind="stable")
        members = np.split(keys[order] % (1 << BITMAP_BITS), np.flatnonzero(np.diff(member[order])) + 1)
        yield pa.RecordBatch.from_arrays(
            [
                trees.dictionary.take(pa.array(groups[0])),
                pa.array(groups[1]),
                pa.array([_packed(_bits(each)) for each in members[: groups.shape[1]]], pa.binary()),
            ],
            ["tree", "part", "bits"],
        )


def _bits(positions: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << BITMAP_BITS, bool)
    bits[positions] = True
    return np.packbits(bits, bitorder="little").view("<u8")


def _packed(words: np.ndarray) -> bytes:
    return zstandard.compress(words.tobytes(), 1)


def _unpacked(bits: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(bits), "<u8")


def _merged(bitmaps: pa.Table) -> pa.Table:
    """One bitmap with the keys of all."""
    words = np.zeros((1 << BITMAP_BITS) // 64, "<u8")
    for bits in bitmaps["bits"]:
        words |= _unpacked(bits.as_py())
    first = bitmaps.slice(0, 1)
    n = pa.array([int(np.bitwise_count(words).sum())], pa.int64())
    return pa.table([first["tree"], first["part"], pa.array([_packed(words)], pa.binary()), n], ["tree", "part", "bits", "n"])


def _ranks(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """How many bits are set before each position, by the counts before its word."""
    directory = np.cumsum(np.append(0, np.bitwise_count(words)), dtype=np.int64)
    word, bit = positions >> 6, (positions & 63).astype(np.uint64)
    below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
    return directory[word] + np.bitwise_count(below)


def _counts_before(counts: DataFrame, digits: int) -> DataFrame:
    """The sum of ``n`` over all smaller parts of the same tree (``before``).

    Directories are stacked, so none holds more than 65,536 entries."""
    upper = F.shiftright("part", DIRECTORY_BITS) if digits > 1 else F.lit(0).cast("long")
    earlier = Window.partitionBy("tree", "upper").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("upper", upper).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if digits == 1:
        return within.select("tree", "part", "before")
    above = _counts_before(
        counts.groupBy("tree", upper.alias("part")).agg(F.sum("n").alias("n")), digits - 1
    ).select("tree", F.col("part").alias("upper"), F.col("before").alias("base"))
    return within.join(above, ["tree", "upper"]).select("tree", "part", (F.col("before") + F.col("base")).alias("before"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The leaves of all trees, the nodes some levels above them, and so on to the tops."""
    tiers = [write_intermediate(nodes)]
    largest = tiers[0].agg(F.max("size")).first()[0] or 1
    for _ in range(0, max(1, (largest - 1).bit_length()), LEVELS):
        tiers.append(write_intermediate(tiers[-1].groupBy("tree", _array()).applyInArrow(_top, NODES)))
    return tiers


def _descend(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The paths (``PATHS``) of the lowest tier, given those of the nodes above the highest."""
    for nodes in reversed(tiers):
        paths = nodes.groupBy("tree", _array()).cogroup(paths.groupBy("tree", "slot")).applyInArrow(_paths, PATHS)
    return paths


def _array() -> Column:
    return F.shiftright("slot", LEVELS)


def _levels(nodes: pa.Table) -> tuple[list[list[bytes]], int]:
    """The digests of one array by slot, those of each level above, and the size of the last
    level in the whole tree."""
    slots = nodes["slot"].to_numpy() % (1 << LEVELS)
    array = np.empty(len(slots), object)
    array[slots] = nodes["digest"].cast(pa.binary()).to_numpy()
    levels, size = [array.tolist()], nodes["size"][0].as_py()
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_hash(b"".join(below[i : i + 2])) for i in range(0, len(below), 2)])
        size = (size + 1) // 2
    return levels, size


def _top(nodes: pa.Table) -> pa.Table:
    """The node above one array."""
    levels, size = _levels(nodes)
    slot = nodes["slot"][0].as_py() >> LEVELS
    values = [nodes["tree"][0].as_py(), slot, size, None, levels[-1][0].decode()]
    return pa.table([[value] for value in values], schema=_NODE_SCHEMA)


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The paths of one array's nodes, given that of the node above it."""
    levels, _ = _levels(nodes)
    top = above.to_pylist()[0]
    paths = [(top["sides"], top["proof"])]
    for level in reversed(levels[:-1]):
        texts = [digest.decode() for digest in level]
        upper, paths = paths, []
        for i in range(len(texts)):
            sides, proof = upper[i >> 1]
            if i ^ 1 < len(texts):
                paths.append((("L" if i & 1 else "R") + sides, texts[i ^ 1] + proof))
            else:
                paths.append(("-" + sides, proof))
    found = [paths[slot] for slot in (nodes["slot"].to_numpy() % (1 << LEVELS)).tolist()]
    n = len(found)
    return pa.table(
        [
            nodes["tree"], nodes["slot"], nodes["key"],
            pa.array([sides for sides, _ in found], pa.string()), pa.array([proof for _, proof in found], pa.string()),
            pa.array([top["subroot"]] * n, pa.string()), pa.array([top["root"]] * n, pa.string()),
        ],
        ["tree", "slot", "key", "sides", "proof", "subroot", "root"],
    )
