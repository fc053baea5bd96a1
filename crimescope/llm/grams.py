"""Vectorised hashing of words and byte strings inside Arrow batches.

Texts stay in their Arrow buffer. A prefix polynomial hash over the buffer
gives the hash of any byte range in constant time, so words, shingles and
byte windows of a whole batch are hashed by a handful of array operations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        held = np.multiply.accumulate(steps)
        if len(held) <= 4 * SLICE_BYTES:
            _powers[base] = held
    return held[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PrefixHash:
    """Polynomial hashes of any byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 1 << 64), n + 1)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64) * STEP)

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every position that has as many."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.zeros(0, np.uint64)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 20
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into runs of whole rows of about ``max_bytes`` of text.

    Yields the rows, their text bytes and the rows' offsets in them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, at = text_buffer(batch.column(batch.schema.get_field_index(text)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), first + max_rows, batch.num_rows)
            yield batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last


def byte_table(outside: bytes) -> np.ndarray:
    """True for every byte value that is not in ``outside``."""
    table = np.ones(256, bool)
    table[list(outside)] = False
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; all other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_ranges(data: np.ndarray, at: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes within a row, and each
    row's first word (with the number of words at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    inside = in_word[data]
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    edges = at[:-1][at[:-1] < len(data)]
    before[edges] = False
    after[edges - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, at, "left")


def word_hashes(data: np.ndarray, at: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the lower-cased text, and each row's first word."""
    data = lower_ascii(data)
    start, end, first = word_ranges(data, at, in_word)
    return PrefixHash(data).ranges(start, end), first


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from every word that has as many after it,
    whatever row they are in."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64) * STEP
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : k + n]
    return mix(total)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of every item, from each row's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _sliding(h: np.ndarray, width: int, least) -> np.ndarray:
    reach = 1
    full = h
    while reach * 2 <= width:
        full = least(full[:-reach], full[reach:])
        reach *= 2
    rest = width - reach
    return least(full[: len(full) - rest], full[rest:]) if rest else full


def winnow(grams: np.ndarray, first: np.ndarray, span: int, size: int) -> np.ndarray:
    """Positions of the grams that are the least of some window.

    ``grams`` holds the hash of ``size`` items from every position, ``first``
    each row's first item. A window is ``span`` consecutive items of one row;
    at least one gram of every window is kept, and the choice depends on the
    window's content alone, so equal windows keep equal grams at the same
    place. Rows shorter than ``span`` keep none.
    """
    width = span - size + 1
    if len(grams) < width:
        return np.zeros(0, np.int64)
    grams = np.maximum(grams, np.uint64(1))
    least = _sliding(grams, width, np.minimum)
    # Windows that run over the end of their row choose nothing.
    for back in range(1, span):
        gone = first[1:] - back
        least[gone[(gone >= 0) & (gone < len(least))]] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(_sliding(padded, width, np.maximum) == grams)
