"""Token ids of whole documents in compact form, for operators that lay out tokens."""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast

from schemaward.llm.byte_bpe import read_ranks
from schemaward.llm.words import SPLIT_PATTERN, WordCache

#: Token ids are kept in 16 bits, which halves what is written and shuffled.
STORED = np.dtype("<u2")
#: Words whose ids a Python worker remembers.
MAX_WORDS = 250_000


class DocumentTokens:
    """Ids of documents by the merges of a rank file, each closed by an end id."""

    def __init__(self, ranks: dict[bytes, int], end_id: int) -> None:
        self.vocabulary_size = max(*ranks.values(), end_id) + 1
        if self.vocabulary_size > np.iinfo(STORED).max + 1:
            raise ValueError(f"a vocabulary of {self.vocabulary_size} ids does not fit {STORED}")
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._end = np.array([end_id], "<i4").tobytes()
        self._words = WordCache(
            lambda text: array("i", encoding.encode_ordinary(text)).tobytes(), MAX_WORDS
        )

    def ids(self, text: str | None) -> np.ndarray:
        """A document's ids; a null text counts as empty and has the end id alone."""
        packed = self._words.packed_ids(text or "") + self._end
        return np.frombuffer(packed, "<i4").astype(STORED)


@lru_cache(maxsize=2)
def _tokens(data: bytes, end_id: int) -> DocumentTokens:
    return DocumentTokens(read_ranks(data), end_id)


def document_tokens(vocabulary: Broadcast, end_id: int) -> DocumentTokens:
    """One encoder per Python worker, with the words it has met."""
    return _tokens(vocabulary.value, end_id)
