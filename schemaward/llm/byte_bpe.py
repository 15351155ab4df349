"""Byte-level BPE encoding and decoding of text columns.

A piece of text is encoded in time linear in its length.  The trie of an Aho-Corasick
automaton finds the longest vocabulary entry at a byte; bytes are mapped to the characters
of the same number (Latin-1), which the automaton needs.  The encoder takes the
longest entry that is compatible with the one before it, then shorter ones, and steps
back where none fits.  Two entries are compatible if merging their joined bytes gives
exactly these two entries; a sequence in which all neighbours are compatible is the
one that the merges themselves produce.  Compatibility is remembered per pair.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from schemaward.llm.words import SPLIT_PATTERN, WordCache

#: Pairs of neighbours, words and pieces that are remembered; beyond it the memory starts anew.
MAX_PAIRS = 1_000_000
MAX_WORDS = 500_000
MAX_PIECES = 200_000
#: Longer pieces are rare and not remembered.
MAX_KEPT = 64
#: In place of a rank where nothing can be merged.
NEVER = float("inf")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 of an entry's bytes and its rank per line."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines()) if a}


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._bytes = {rank: entry for entry, rank in ranks.items()}
        self._lengths = {rank: len(entry) for entry, rank in ranks.items()}
        self._ranks = {entry.decode("latin-1"): rank for entry, rank in ranks.items()}
        self._longest = max(self._lengths.values())
        self._split = regex.compile(pattern)
        self._trie = ahocorasick.Automaton()
        for entry, rank in self._ranks.items():
            self._trie.add_word(entry, rank)
        self._shorter = {rank: self._longest_prefix(entry) for entry, rank in self._ranks.items()}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._merges: dict[int, list[tuple[float, str, str]]] = {}
        self._pieces: dict[str, list[int]] = {}
        self._words = WordCache(self._encode_text, MAX_WORDS)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        return np.frombuffer(self._words.packed_ids(text), "<i4")

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))

    def _encode_text(self, text: str) -> bytes:
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return array("i", self.encode_piece(text.encode())).tobytes()  # letters are one match
        ids = array("i")
        for piece in self._split.findall(text):
            known = self._pieces.get(piece)
            if known is None:
                known = self.encode_piece(piece.encode())
                if len(piece) <= MAX_KEPT:
                    if len(self._pieces) >= MAX_PIECES:
                        self._pieces.clear()
                    self._pieces[piece] = known
            ids.extend(known)
        return ids.tobytes()

    def _longest_prefix(self, entry: str) -> int | None:
        """The longest entry that is a proper prefix of this one."""
        prefixes = (self._ranks.get(entry[:n]) for n in range(len(entry) - 1, 0, -1))
        return next((p for p in prefixes if p is not None), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        text = piece.decode("latin-1")
        ranks, longest_prefix = self._ranks, self._trie.longest_prefix
        if text in ranks:
            return [ranks[text]]
        lengths, pairs, shorter = self._lengths, self._pairs, self._shorter
        size = len(text)
        dead_ends = set()
        ids: list[int] = []
        at, last = 0, -1
        candidate: int | None = -1
        while at < size:
            if candidate == -1:  # not looked up yet: every byte is an entry, so one is found
                rest = text[at : at + self._longest]
                length = longest_prefix(rest)
                while (candidate := ranks.get(rest[:length])) is None:
                    length -= 1
            while candidate is not None:
                end = at + lengths[candidate]
                if end not in dead_ends:
                    fits = last < 0 or pairs.get((last, candidate))
                    if fits is None:
                        fits = self._compatible(last, candidate)
                    if fits:
                        break
                candidate = shorter[candidate]
            if candidate is None:
                dead_ends.add(at)
                candidate = ids.pop()
                at -= lengths[candidate]
                last = ids[-1] if ids else -1
            else:
                ids.append(candidate)
                at, last, candidate = end, candidate, -1
        return ids

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two entries gives these two again.

        Both entries are merged side by side, always the lowest rank first and the leftmost
        of equal ranks.  They are incompatible if the parts at the border merge first."""
        before, after = self._merge_steps(left), self._merge_steps(right)
        i = j = 0
        while True:
            own, _, border_left = before[i]
            other, border_right, _ = after[j]
            across = self._ranks.get(border_left + border_right, NEVER)
            if own == other == across == NEVER:
                fits = True
                break
            if own <= across and own <= other:
                i += 1
            elif across <= other:
                fits = False
                break
            else:
                j += 1
        if len(self._pairs) >= MAX_PAIRS:
            self._pairs.clear()
        self._pairs[left, right] = fits
        return fits

    def _merge_steps(self, rank: int) -> list[tuple[float, str, str]]:
        """Rank of the next merge inside an entry, its first and its last part, at each step."""
        if rank not in self._merges:
            parts = list(self._bytes[rank].decode("latin-1"))
            steps = []
            while len(parts) > 1:
                joined = [self._ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                lowest = min(joined)
                steps.append((lowest, parts[0], parts[-1]))
                i = joined.index(lowest)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._merges[rank] = [*steps, (NEVER, parts[0], parts[0])]
        return self._merges[rank]


@lru_cache(maxsize=2)
def _coder(data: bytes) -> ByteBpe:
    """One coder per vocabulary and Python worker, with what it has remembered."""
    return ByteBpe(read_ranks(data))


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file, of fixed size, from the machine that starts the job to all workers."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_column(text: Column, vocabulary: Broadcast) -> Column:
    """Ids (array<int>) of whole texts, special tokens treated as plain text.

    A null or empty text has no ids (an empty array)."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary.value)
        ids = [coder.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype="int32")
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "<i4"), *ids]))

    return encode(text)


def decode_column(ids: Column, vocabulary: Broadcast) -> Column:
    """The bytes that arrays of ids stand for; null for a null array.

    An id outside the vocabulary fails the job."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        coder = _coder(vocabulary.value)
        return pa.array(
            [coder.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists],
            pa.binary(),
        )

    return decode(ids)
