"""Hashed tokens of whole text batches, computed with numpy.

A batch's UTF-8 bytes are one array.  Prefix sums of a polynomial in 64-bit
arithmetic give the hash of any byte range in constant time, so no Python
object is made per token.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text that are handled at once; a longer text is handled alone.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Token classes of bytes; runs of one class other than 0 are tokens.
SPACED = np.ones(256, np.uint8)
SPACED[[32, *range(9, 14)]] = 0
# Letters and digits (all bytes of non-ASCII characters too) apart from symbols.
SYMBOLS_APART = np.full(256, 2, np.uint8)
SYMBOLS_APART[[32, *range(9, 14)]] = 0
SYMBOLS_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LETTERS = np.where(SYMBOLS_APART == 1, 1, 0).astype(np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


class Tokens(NamedTuple):
    """The tokens of a block of texts, in order."""

    data: np.ndarray  # the block's bytes, A-Z in lower case
    starts: np.ndarray  # byte range of each token
    ends: np.ndarray
    texts: np.ndarray  # tokens of text i are texts[i]:texts[i + 1]
    sums: np.ndarray  # prefix sums of the hash polynomial

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each token, or of its first `length` bytes."""
        ends = self.ends if length is None else np.minimum(self.starts + length, self.ends)
        inverse = _powers(_table_size(len(self.data)))[1]
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])

    def __len__(self) -> int:
        return len(self.texts) - 1


def _table_size(n: int) -> int:
    return 1 << max(20, int(n).bit_length())


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Splits a string column into runs of rows of about `size` bytes; yields
    each run with its first row's number.  Null texts become empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def tokenize(texts: pa.Array, classes: np.ndarray = SPACED) -> Tokens:
    """The tokens of a large_string array without nulls."""
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = _LOWER[np.frombuffer(body, np.uint8)[at[0] : at[-1]]] if body else np.empty(0, np.uint8)
    at = at - at[0]
    kinds = classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[at] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    token = kinds[starts] != 0
    starts, ends = starts[token], ends[token]
    sums = np.zeros(len(data) + 1, np.uint64)
    powers = _powers(_table_size(len(data)))[0]
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return Tokens(data, starts, ends, np.searchsorted(starts, at), sums)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive values."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k : k + count]
    return mix(out)
