"""Write token sequences in a random training order that can be read in sequence.

Sequences are numbered 0 to n - 1, and a keyed permutation of these numbers gives each its
slot in the training order.  The permutation is a Feistel network over the smallest even
number of bits that holds n; a result of n or more is put through again until it falls below
n (cycle walking), so slots are dense and no table of them exists.  Every slot has the same
number of bytes and every shard the same number of slots: where a slot lies follows from its
number, and a training run resumes anywhere by seeking.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemaward.llm.token_table import STORED, document_tokens
from schemaward.session import write_intermediate

ROUNDS = 6
MANIFEST = "manifest.json"


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each of ``numbers`` (below ``size``) goes in the permutation chosen by ``key``."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    round_keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)
    slots = numbers.astype(np.uint64)
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> half, slots[walking] & mask
        for round_key in round_keys:
            left, right = right, left ^ (_mixed(right ^ round_key) & mask)
        slots[walking] = left << half | right
        walking = slots >= size
    return slots.astype(np.int64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the finalizer of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def slot_column(number: Column, size: int, key: int) -> Column:
    """Slots of a column of sequence numbers."""

    @F.arrow_udf("long")
    def compute(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(), size, key))

    return compute(number)


def token_sequences(documents: DataFrame, vocabulary: Broadcast, end_id: int, length: int) -> DataFrame:
    """Cut the tokens of ``documents`` (``doc_id``, ``text``), laid end to end, into sequences.

    Returns ``part``, ``place`` in it, ``first_doc_id``, the document of the first token,
    ``n_tokens`` and ``ids``.  Each part of the table ends with one shorter sequence at most.
    A null text counts as empty and gives the end id alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        rest, rest_doc = np.empty(0, STORED), None
        for batch in batches:
            encoder = document_tokens(vocabulary, end_id)
            keys = batch.column("doc_id").to_pylist()
            ids = [encoder.ids(t.as_py()) for t in batch.column("text")]
            starts = len(rest) + np.cumsum([0, *map(len, ids)])
            line = np.concatenate([rest, *ids])
            whole = len(line) // length * length
            owner = np.searchsorted(starts, np.arange(0, len(line), length), side="right") - 1
            docs = [keys[i] if i >= 0 else rest_doc for i in owner.tolist()]
            count = whole // length
            yield _sequences(part, place, docs[:count], line[:whole].reshape(-1, length))
            place += count
            rest = line[whole:]
            rest_doc = docs[count] if len(rest) else None
        if len(rest):
            yield _sequences(part, place, [rest_doc], rest.reshape(1, -1))

    schema = "part int, place long, first_doc_id long, n_tokens int, ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def _sequences(part: int, place: int, docs: list, ids: np.ndarray) -> pa.RecordBatch:
    n = len(docs)
    made = {
        "part": pa.array([part] * n, pa.int32()),
        "place": pa.array(range(place, place + n), pa.int64()),
        "first_doc_id": pa.array(docs, pa.int64()),
        "n_tokens": pa.array([ids.shape[1]] * n, pa.int32()),
        "ids": pa.array([row.tobytes() for row in ids], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(made)


def write_training_order(
    sequences: DataFrame, folder: str, length: int, key: int, slots_per_shard: int, padding_id: int
) -> DataFrame:
    """Write all ``sequences`` to shards under ``folder`` in the order chosen by ``key``.

    Returns one row per sequence with its ``slot``, ``shard``, ``byte_offset`` there,
    ``first_doc_id``, ``n_tokens`` and the CRC-32 of its stored bytes.  Shorter sequences are
    filled with ``padding_id``, an id that no token has; the manifest names it.  ``folder`` is a
    path or URI that all machines share.  Each task writes a range of shards, each under a name
    of its own that is then changed, so a repeated task does no harm.  Without sequences only
    the manifest is written."""
    kept = write_intermediate(sequences, level=6)
    # One row per part, however many sequences there are.
    sizes = kept.groupBy("part").agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    total = kept.count()
    stride = length * STORED.itemsize
    padding = np.full(length, padding_id, STORED).tobytes()
    shards = -(-total // slots_per_shard) or 1
    tasks = min(shards, int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        kept.join(F.broadcast(before), "part")
        .withColumn("slot", slot_column(F.col("before") + F.col("place"), total, key))
        .withColumn("shard", F.expr(f"slot div {slots_per_shard}"))
        .select("shard", "slot", "first_doc_id", "n_tokens", _compressed("ids").alias("ids"))
        .repartitionById(tasks, F.expr(f"cast(shard * {tasks} div {shards} as int)"))
        .sortWithinPartitions("slot")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        attempt = TaskContext.get().taskAttemptId()
        decompress = zstandard.ZstdDecompressor().decompress
        shard, out = None, None
        for batch in batches:
            checks = []
            for number, ids in zip(batch.column("shard").to_pylist(), batch.column("ids")):
                if number != shard:
                    _finish(files, root, shard, attempt, out)
                    shard, out = number, files.open_output_stream(f"{root}/{_name(number)}.{attempt}")
                record = decompress(ids.as_py())
                record += padding[len(record) :]
                out.write(record)
                checks.append(zlib.crc32(record))
            slots = batch.column("slot").to_numpy()
            yield pa.RecordBatch.from_pydict(
                {
                    "slot": slots,
                    "shard": batch.column("shard"),
                    "byte_offset": slots % slots_per_shard * stride,
                    "first_doc_id": batch.column("first_doc_id"),
                    "n_tokens": batch.column("n_tokens"),
                    "crc32": pa.array(checks, pa.int64()),
                }
            )
        _finish(files, root, shard, attempt, out)

    manifest = {"sequences": total, "length": length, "slots_per_shard": slots_per_shard, "key": key, "padding_id": padding_id}
    _write_manifest(folder, manifest)
    schema = "slot long, shard long, byte_offset long, first_doc_id long, n_tokens int, crc32 long"
    return write_intermediate(ordered.mapInArrow(write, schema))


def _compressed(column: str) -> Column:
    """Smaller values for the shuffle, whose own compression does little for token ids."""

    @F.arrow_udf("binary")
    def compress(values: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3)
        return pa.array([compressor.compress(value.as_py()) for value in values], pa.binary())

    return compress(column)


def _name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _finish(files: FileSystem, root: str, shard: int | None, attempt: int, out) -> None:
    if out is not None:
        out.close()
        files.move(f"{root}/{_name(shard)}.{attempt}", f"{root}/{_name(shard)}")


def _file_system(folder: str) -> tuple[FileSystem, str]:
    """The file system and path that a URI or a plain absolute path stands for."""
    return FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def _write_manifest(folder: str, manifest: dict) -> None:
    files, root = _file_system(folder)
    files.create_dir(root)
    with files.open_output_stream(f"{root}/{MANIFEST}") as out:
        out.write(json.dumps(manifest).encode())


def read_training_order(folder: str, slot: int = 0) -> Iterator[np.ndarray]:
    """Sequences from ``slot`` on in training order, without padding, read shard by shard."""
    files, root = _file_system(folder)
    with files.open_input_stream(f"{root}/{MANIFEST}") as file:
        manifest = json.loads(file.read())
    stride = manifest["length"] * STORED.itemsize
    while slot < manifest["sequences"]:
        shard, place = divmod(slot, manifest["slots_per_shard"])
        with files.open_input_file(f"{root}/{_name(shard)}") as file:
            file.seek(place * stride)
            while record := file.read(stride):
                ids = np.frombuffer(record, STORED)
                yield ids[ids != manifest["padding_id"]]
                slot += 1
