"""Helpers for texts inside Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import regex

#: The split pattern of the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_BLANK_RUN = regex.compile(r"\s \s|\s $")


def utf8_values(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, nulls as empty, without decoding them."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


class WordCache(dict):
    """Ids of texts, encoding each distinct word only once.

    Under ``SPLIT_PATTERN`` a match always starts at a space that follows a
    non-space, so text between such spaces can be encoded on its own.  The dict maps
    a word to the packed little-endian 32-bit ids of the word with its space in
    front.  Texts whose runs of white space a cut at every space would change are
    encoded whole.  At ``limit`` words the cache starts anew and keeps the last
    generation to draw on, so frequent words stay; memory is bounded, the result is not
    touched."""

    def __init__(self, encode: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self._encode = encode
        self._limit = limit
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or self._encode(" " + word)
        if len(word) <= 64:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def packed_ids(self, text: str) -> bytes:
        """All ids of ``text`` as little-endian 32-bit integers."""
        if _BLANK_RUN.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))
