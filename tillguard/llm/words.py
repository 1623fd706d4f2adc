"""Word splitting and hashing of whole Arrow text columns at once.

A batch of texts is one long run of UTF-8 bytes. ``WordBatch`` finds the words
of all texts in that run and gives each a 64-bit hash, so that operators can
hash windows of words without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64

#: Bytes of text whose words are worked on at a time, whatever the size of an Arrow batch.
SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_STEP = U64(0xD6E8FEB86659FD93)

#: Bytes that end a word: ASCII white space.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that end a word when only letters, digits and non-ASCII characters count.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=U64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of each span of bytes; another odd ``base`` gives an independent one."""
    if not len(data):
        return np.zeros(len(begin), U64)
    # Span value = sum(byte * base**(i - begin)), taken from running sums.
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum((data.astype(U64) + U64(1)) * _powers(U64(base), len(data)), out=sums[1:])
    value = (sums[end] - sums[begin]) * _powers(U64(pow(base, -1, 1 << 64)), len(data) + 1)[begin]
    return mix(value + (end - begin).astype(U64) * _STEP)


class WordBatch:
    """The words of a batch of texts.

    ``begin`` and ``end`` are byte positions in ``data``; ``first[k]`` is the
    number of the first word of text ``k`` and ``first[-1]`` the number of
    words. A null text has no words.
    """

    def __init__(self, texts: pa.Array, breaks: bytes, lower: bool = False):
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        start, stop = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        data = np.frombuffer(body, dtype=np.uint8)[start:stop] if body is not None else np.empty(0, np.uint8)
        offsets = offsets - start if len(texts) else np.zeros(1, np.int64)
        if lower:
            fold = np.arange(256, dtype=np.uint8)
            fold[65:91] += 32
            data = fold[data]
        inside = np.ones(256, dtype=bool)
        inside[list(breaks)] = False
        word = inside[data]
        opens = word.copy()
        opens[1:] &= ~word[:-1]
        closes = word.copy()
        closes[:-1] &= ~word[1:]
        # A text's last word ends with the text even where the next text begins with a word.
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = word[edges]
        closes[edges - 1] = word[edges - 1]
        self.data = data
        self.begin = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.begin, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        return span_hashes(self.data, self.begin, self.end)

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive words from each position; windows over the end are left out."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, U64)
    value = np.zeros(count, dtype=U64)
    for k in range(size):
        value *= _STEP
        value += words[k : k + count]
    return mix(value)


def window_fits(first: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` words from each window position lie in one text."""
    total = int(first[-1])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return (left >= size)[: max(total - size + 1, 0)]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``size`` bytes of text each; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    begin = 0
    while begin < batch.num_rows:
        done = ends[begin - 1] if begin else 0
        stop = max(int(np.searchsorted(ends, done + size, side="right")), begin + 1)
        yield batch.slice(begin, stop - begin)
        begin = stop
