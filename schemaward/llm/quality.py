"""Quality rules for texts: length, repetition, and how well zstandard compresses them.

Text that repeats itself compresses far better than prose, random characters hardly at
all.  Both are judged on the whole text and on fixed chunks of it: the whole text shows
long passages that come back, the chunks show text that is half noise and half filler and
looks ordinary on average.  Short texts compress less, so the limits depend on length.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Compressed size by original size: lowest and highest accepted ratio up to a length in bytes.
#: The upper limits lie between clean prose in English, French, German and Spanish and words of
#: random letters and digits; from 3 KB on they also lie below words of random small letters, and
#: from 8 KB on below words of random hex digits.
#: Under 128 bytes neither compresses enough to tell them apart.
BANDS = (
    (128, 0.40, float("inf")),
    (160, 0.40, 0.94),
    (192, 0.40, 0.91),
    (256, 0.40, 0.89),
    (384, 0.32, 0.83),
    (512, 0.32, 0.80),
    (768, 0.32, 0.76),
    (1_024, 0.32, 0.74),
    (2_048, 0.26, 0.69),
    (3_072, 0.26, 0.64),
    (4_096, 0.26, 0.57),
    (8_192, 0.22, 0.57),
    (16_384, 0.22, 0.51),
    (float("inf"), 0.18, 0.49),
)
#: Bytes of a chunk, and the share of chunks outside their band that rejects a text.
CHUNK, BAD_CHUNKS = 4_096, 0.5
LEVEL = 3

MIN_WORDS = 20
#: Words of a window that must not come back, and the highest percentage of words in such.
WINDOW, MAX_REPEATED = 8, 30

SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def quality_column(text: Column) -> Column:
    """Struct of measures and verdicts for each whole text.

    Words are runs of characters other than ASCII white space.  ``word_chars`` counts
    characters in words, ``n_symbols`` those of markup and tables, ``n_dup_lines`` lines
    with a word that equal an earlier line, ``n_repeat_words`` words inside any
    eight-word window that occurs twice or more.  ``base_failed`` marks texts that are
    short or repeat too many words.  ``kept`` is true for texts that pass this and the
    compression bands.  A null text counts as empty, has no words and is not kept;
    ``ratio`` and ``bad_chunks`` are then null."""

    @F.arrow_udf(MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        rows = [measures(t.as_py() or "", compressor) for t in texts]
        return pa.array(rows, pa.struct(_FIELDS))

    return measure(text)


_FIELDS = [
    (name, {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[kind])
    for name, kind in map(str.split, MEASURES.split(","))
]


def measures(text: str, compressor: zstandard.ZstdCompressor) -> dict:
    """The measures of one text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    ratio, bad_chunks = None, None
    if data:
        ratio = len(compressor.compress(data)) / len(data)
        chunks = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
        outside = [not in_band(len(compressor.compress(c)) / len(c), len(c)) for c in chunks]
        bad_chunks = sum(outside) / len(outside)
    base_failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED * len(words)
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(data) - len(data.translate(None, SPACE))),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "ratio": ratio,
        "bad_chunks": bad_chunks,
        "base_failed": base_failed,
        "kept": not base_failed and in_band(ratio, len(data)) and bad_chunks < BAD_CHUNKS,
    }


def in_band(ratio: float, length: int) -> bool:
    """Whether a ratio is ordinary for a text of so many bytes."""
    lowest, highest = next((low, high) for most, low, high in BANDS if length <= most)
    return lowest <= ratio <= highest


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of consecutive words which occurs twice or more."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    rolled = np.zeros(count, np.int64)
    for i in range(window):
        rolled = rolled * 1_000_003 + hashes[i : i + count]
    rolled.sort()
    if not (rolled[1:] == rolled[:-1]).any():
        return 0  # equal windows have equal hashes
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    windows = [joined[a : b - 1] for a, b in zip(starts, ends[window - 1 :])]
    found = Counter(windows)
    covered = np.zeros(len(words), bool)
    for i, text in enumerate(windows):
        if found[text] > 1:
            covered[i : i + window] = True
    return int(covered.sum())
