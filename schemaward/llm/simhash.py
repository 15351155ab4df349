"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, and near copies differ in few of them.  Links between distinct
fingerprints come from a self-join of binary tries: pairs of nodes are followed down
together, differing bits add up, and a pair is left as soon as it has more than allowed.

For a distributed join the bits are divided into one block more than may differ, so that
linked fingerprints agree on at least one block.  Each fingerprint goes into one trie per
block, in which that block comes first; tries are grouped by the block's value.  A large
group is dealt out by parts: every two parts meet in one task, which holds a bounded number
of fingerprints.  Each task returns a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaward.llm.components import connected_components
from schemaward.session import write_intermediate

BITS = 64
#: Distinct fingerprints in one part of a group; a task joins two parts.
PART = 8_192
#: Pairs of fingerprints compared at once, and the most below two nodes to compare directly.
COMPARED, LEAVES = 1 << 18, 256

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_ASCII_LOWER = bytes.maketrans(_UPPER, _LOWER)


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, repeats included.

    A-Z are lower-cased and words are split at ASCII white space.  A text of fewer words
    is one shingle; a text without words has fingerprint zero."""
    words = text.encode().translate(_ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last)
    )
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """Fingerprints as signed 64-bit integers; a null text has zero, like an empty one."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_py() or "", shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return compute(text)


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    One row per row of ``documents``: ``doc_id``, ``fingerprint`` (signed 64-bit integer)
    and ``component_id``, the smallest key in the group.  Fingerprints link if they differ
    in at most ``max_bits`` bits.  Repeated rows stay repeated; a row with a null key is
    grouped too, and ``component_id`` is null only where a group has no other keys.  Other
    columns are ignored; an empty table gives no rows."""
    marked = write_intermediate(
        documents.select(
            F.col(key).alias("doc_id"),
            fingerprint_column(F.col(text), shingle_words).alias("fingerprint"),
        )
    )
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(
        groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.select("fingerprint", "root").join(first, "root").drop("root")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with only the first row of each group of near duplicates.

    All columns stay as they are.  Rows are told apart by a number of their own, so keys may
    be null or repeated.  The numbers are written together with the documents: given anew at
    every read, they would depend on how the table is split."""
    numbered = write_intermediate(
        documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    )
    groups = near_duplicates(numbered.select("row", F.col("document")[text].alias("text")), key="row")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return numbered.join(kept, "row", "left_semi").select("document.*")


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join every two fingerprints at most ``max_bits`` apart,
    directly or through others.  ``fingerprints`` holds each value once."""
    width = -(-BITS // (max_bits + 1))
    turns = F.array(*[F.struct(F.lit(i).alias("turn"), _turned("fingerprint", i * width).alias("code")) for i in range(max_bits + 1)])
    tries = (
        fingerprints.select(F.explode(turns).alias("trie"))
        .select("trie.turn", "trie.code")
        .withColumn("top", F.shiftrightunsigned("code", BITS - width))
    )
    parts = (
        tries.groupBy("turn", "top").count().where(F.col("count") > PART)
        .select("turn", "top", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("code"), "parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("own"))
    meeting = F.when(F.col("parts") > 1, others).otherwise(F.array(F.lit(0)))
    dealt = (
        tries.join(parts, ["turn", "top"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(meeting))
        .select(
            "turn", "top", "code",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )
    group = ["turn", "top", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turns, groups, codes in _whole_groups(batches):
            child, parent = trie_forest(codes, groups, BITS - width, max_bits)
            shift = (turns[child] * width).astype(np.uint64)
            ends = [_turned_back(codes[x], shift).view(np.int64) for x in (child, parent)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    return (
        dealt.repartition(*group)
        .sortWithinPartitions(*group, "code")
        .mapInArrow(link, "a long, b long")
    )


def _turned(column: str, bits: int) -> Column:
    """The 64 bits of a column turned left."""
    if not bits:
        return F.col(column)
    return F.shiftleft(column, bits).bitwiseOR(F.shiftrightunsigned(column, BITS - bits))


def _turned_back(codes: np.ndarray, shift: np.ndarray) -> np.ndarray:
    return np.where(shift == 0, codes, codes >> shift | codes << (np.uint64(BITS) - shift) % np.uint64(BITS))


def _whole_groups(batches: Iterator[pa.RecordBatch]):
    """Regroup sorted batches so that no group is divided: turn, group number and code."""
    rest: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in (0, 1, 3, 4, 2)])
        rest.append(rows)
        if (rows[:4, 0] == rows[:4, -1]).all() and sum(x.shape[1] for x in rest) < 4 * PART:
            continue
        rows = np.concatenate(rest, axis=1)
        changes = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)) + 1
        if len(changes):
            yield _numbered(rows[:, : changes[-1]])
            rest = [rows[:, changes[-1] :]]
        else:
            rest = [rows]
    if rest:
        yield _numbered(np.concatenate(rest, axis=1))


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    changes = np.concatenate([[0], (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)])
    codes = rows[4].view(np.uint64)
    groups = np.cumsum(changes)
    order = np.lexsort((codes, groups))  # Spark sorts codes as signed numbers
    return rows[0][order], groups[order], codes[order]


def trie_forest(
    codes: np.ndarray, groups: np.ndarray, bits: int, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links within each group of codes, as positions of a code and of its group's first.

    ``codes`` are unsigned, sorted within their groups, and agree within a group on all
    but the lowest ``bits`` bits.  A trie node is a range of them."""
    labels = np.arange(len(codes))
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    last = np.append(first[1:], len(codes))
    pairs = np.stack([first, last, first, last, np.zeros_like(first)])
    for bit in range(bits - 1, -1, -1):
        small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= LEAVES
        _compare(codes, labels, pairs[:, small], max_bits)
        pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            break
        ones = np.append(0, np.cumsum(codes >> np.uint64(bit) & np.uint64(1))).astype(np.int64)
        a, a_end, b, b_end, errors = pairs
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        pairs = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, errors]),
                np.stack([a_mid, a_end, b_mid, b_end, errors]),
                np.stack([a, a_mid, b_mid, b_end, errors + 1]),
                np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, ~same],
            ],
            axis=1,
        )
        pairs = pairs[:, (pairs[4] <= max_bits) & (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])]
    _compare(codes, labels, pairs, max_bits)
    child = np.flatnonzero(labels != np.arange(len(codes)))
    return child, labels[child]


def _compare(codes: np.ndarray, labels: np.ndarray, pairs: np.ndarray, max_bits: int) -> None:
    """Compare all codes below pairs of nodes and give linked ones the same label."""
    a, a_end, b, b_end, _ = pairs
    width = b_end - b
    sizes = (a_end - a) * width
    slices = np.searchsorted(np.cumsum(sizes), np.arange(COMPARED, sizes.sum(), COMPARED))
    for part in np.split(np.arange(len(sizes)), slices):
        n = sizes[part]
        node = np.repeat(part, n)
        k = np.arange(len(node)) - np.repeat(np.cumsum(n) - n, n)
        i, j = a[node] + k // width[node], b[node] + k % width[node]
        near = (i < j) & (np.bitwise_count(codes[i] ^ codes[j]) <= max_bits)
        _join(labels, i[near], j[near])


def _join(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give each linked set the smallest of its positions as label."""
    while True:
        low, high = np.minimum(labels[i], labels[j]), np.maximum(labels[i], labels[j])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        i, j = i[apart], j[apart]
