"""Passages that repeat themselves with a fixed period, such as looped output.

A run is a stretch of words in which words one period apart are equal, at least
three periods long and as long as possible. Periods too short for sampling are
found by comparing the text with itself at each lag. Longer ones are searched
scale by scale, each scale for periods up to half as long again as its least.
There the hash of as many words as the longest period is taken from every word,
and only the least of each window stays. In a run, equal windows lie a period
apart and keep equal words, so its period is the distance between two
neighbouring equal minima. Such a pair is extended to both sides by comparing
hashes of ranges, and the result is checked on the words themselves.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.llm.grams import WHITE_SPACE, byte_table, text_slices, winnow, word_ranges

MIN_WORDS = 24
REPEATS = 3
# The longest period that is found by comparing at its lag.
SCANNED_LAGS = 8
PRIMES = ((1 << 31) - 1, (1 << 31) - 19)
BASES = (1_000_003, 998_244_353)


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    held = np.ones(1, np.uint64)
    while len(held) < n:
        held = np.concatenate([held, held * np.uint64(pow(base, len(held), prime)) % np.uint64(prime)])
    return held[:n]


class RangeHash:
    """Hashes of any ranges of a sequence of numbers, modulo two primes.

    Unlike sums modulo a power of two, these tell apart sequences that double
    themselves."""

    def __init__(self, items: np.ndarray):
        self.parts = []
        for base, prime in zip(BASES, PRIMES, strict=True):
            p = np.uint64(prime)
            sums = np.zeros(len(items) + 1, np.uint64)
            np.cumsum((items.astype(np.uint64) + np.uint64(1)) * _powers(base, prime, len(items)) % p, out=sums[1:])
            self.parts.append((sums % p, _powers(pow(base, -1, prime), prime, len(items) + 1), p))

    def ranges(self, start, end) -> np.ndarray:
        """``start`` and ``end`` are positions or slices of them."""
        first, second = (((sums[end] + p - sums[start]) * back[start] % p) for sums, back, p in self.parts)
        return (first << np.uint64(32)) | second


def _scan(words: np.ndarray, ends: np.ndarray, lag: int, least: int) -> np.ndarray:
    """Runs (start, end, lag) of ``least`` words or more, by comparing at ``lag``."""
    if len(words) <= lag:
        return np.zeros((0, 3), np.int64)
    same = (words[:-lag] == words[lag:]) & (ends[:-lag] == ends[lag:])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    start, end = edges[::2], edges[1::2] + lag
    long = end - start >= least
    return np.column_stack([start[long], end[long], np.full(long.sum(), lag)])


def _shared(hashes: RangeHash, a: np.ndarray, b: np.ndarray, room: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or before them) are equal, at most ``room``."""
    low, high = np.zeros_like(room), room.copy()
    while (low < high).any():
        mid = (low + high + 1) // 2
        same = hashes.ranges(a, a + mid) == hashes.ranges(b, b + mid) if ahead else hashes.ranges(a - mid, a) == hashes.ranges(b - mid, b)
        low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
    return low


def _seeded(words: np.ndarray, first: np.ndarray, ends: np.ndarray, hashes: RangeHash, period: int, longest: int) -> np.ndarray:
    """Runs whose period is from ``period`` to ``longest``, by equal minima.

    Windows of two periods fit into a run twice, one period apart. Their grams
    are no shorter than the period, so within a run equal grams lie whole
    periods apart and the next equal minimum is one period away."""
    n = len(words)
    if n < longest:
        return np.zeros((0, 3), np.int64)
    grams = hashes.ranges(slice(0, n - longest + 1), slice(longest, n + 1))
    place = winnow(grams, first, 2 * period, longest)
    place = place[np.argsort(grams[place], kind="stable")]
    a, b = place[:-1], place[1:]
    seed = (grams[a] == grams[b]) & (ends[a] == ends[b]) & (b - a >= period) & (b - a <= longest)
    a, b = a[seed], b[seed]
    begins = first[np.searchsorted(first, a, "right") - 1]
    start = a - _shared(hashes, a, b, a - begins, False)
    end = b + _shared(hashes, a, b, ends[a] - b, True)
    found = np.unique(np.column_stack([start, end, b - a]), axis=0)
    found = found[found[:, 1] - found[:, 0] >= REPEATS * found[:, 2]]
    checked = [np.zeros((0, 3), np.int64)]
    for start, end, lag in found.tolist():
        if (words[start : end - lag] == words[start + lag : end]).all():
            checked.append(np.array([[start, end, lag]]))
        else:  # Different words with equal hashes: compare the whole row.
            row = int(np.searchsorted(first, start, "right")) - 1
            own = slice(first[row], first[row + 1])
            checked.append(_scan(words[own], ends[own], lag, REPEATS * lag) + [first[row], first[row], 0])
    return np.concatenate(checked)


def find_periods(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of a batch of texts as rows (start, end, period), by start and period.

    ``words`` holds a number per word, equal for equal words, ``first`` each
    text's first word and the end. Runs have their smallest period."""
    sizes = np.diff(first)
    # Longest texts first, so that those long enough for a scale lie together.
    order = np.argsort(-sizes, kind="stable")
    lengths = sizes[order]
    at = np.concatenate([[0], np.cumsum(lengths)])
    shift = np.repeat(first[:-1][order] - at[:-1], lengths)
    words = words[np.arange(len(shift)) + shift]
    ends = np.repeat(at[1:], lengths)
    found = [np.zeros((0, 3), np.int64)]
    some = lambda least: int(np.searchsorted(-lengths, -least, "right"))
    for lag in range(1, SCANNED_LAGS + 1):
        least = max(min_words, REPEATS * lag)
        n = at[some(least)]
        found.append(_scan(words[:n], ends[:n], lag, least))
    period = SCANNED_LAGS + 1
    rows = some(max(min_words, REPEATS * period))
    hashes = RangeHash(words[: at[rows]]) if rows else None
    while rows:
        longest, n = period * 3 // 2, at[rows]
        part = _seeded(words[:n], at[: rows + 1], ends[:n], hashes, period, longest)
        found.append(part[part[:, 1] - part[:, 0] >= min_words])
        period = longest + 1
        rows = some(max(min_words, REPEATS * period))
        hashes.parts = [(sums[: at[rows] + 1], back[: at[rows] + 1], p) for sums, back, p in hashes.parts]
    runs = np.concatenate(found)
    runs[:, :2] += shift[runs[:, 0]][:, None] if len(runs) else 0
    # A stretch also repeats at every multiple of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words(data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch of texts, and each text's first word."""
    inside = byte_table(WHITE_SPACE)
    start, end, first = word_ranges(data, at, inside)
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    letters = np.ascontiguousarray(data[inside[data]])
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]), first


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Finds the periodic runs of every whole text and keeps one period of each.

    Words are parted by spaces, tabs and line breaks. Returns one row per
    document row: ``id_col``, n_words, runs (start and length in words, period;
    by start, then period) and collapsed, the text without words that some run
    holds after its first period, joined by single spaces. Runs are at least
    ``min_words`` words and three periods long. A null or empty text has no
    words, no runs and an empty collapsed text. Repeated rows and null ids are
    documents like any other.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches):
        for part, data, at in text_slices(batches, "text"):
            words, first = _words(data, at)
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            runs = find_periods(codes, first, min_words)
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 1], -1)
            kept = np.cumsum(depth)[:-1] == 0
            left = pa.LargeListArray.from_arrays(
                np.concatenate([[0], np.cumsum(kept)])[first], words.filter(pa.array(kept)).cast(pa.large_string())
            )
            row = np.searchsorted(first, runs[:, 0], "right") - 1
            lists = pa.ListArray.from_arrays(
                np.searchsorted(row, np.arange(len(first))).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[row]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(run)),
            )
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(first)), lists, pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                names=["id", "n_words", "runs", "collapsed"],
            )

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(collapse, schema).withColumnRenamed("id", id_col)
