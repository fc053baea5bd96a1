"""Passages that repeat an earlier document, removed byte by byte.

A byte goes if it lies in a string of ``span`` bytes that also starts in a
document with a smaller id. Such strings are found by sorting suffixes: two
suffixes are compared at their first different byte, which a binary search on
their prefix hashes finds, and a merge sort needs few such comparisons.
Neighbours in the sorted order are then compared byte by byte, so equal hashes
of different strings decide nothing.

Sorting a suffix for every byte of a corpus would move many times its size, so
only suffixes that can matter are sorted. Winnowing keeps one anchor gram in
every string of ``span`` bytes, chosen by its content alone: equal strings have
equal anchors at the same place. A first exchange, of hashes alone, finds the
anchors that occur in several documents. Only the bytes around these go to the
second. There the suffixes that start at an anchor are sorted, and so are the
texts before it, read backwards: a string repeats if both its parts do.

Groups of equal anchors or equal surroundings are reduced inside every task
first, so a passage that stands in a third of all documents does not pile up in
one task. What a task receives is sorted by bucket and read bucket by bucket,
so it holds a small part of its partition at a time.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crimescope.llm.grams import BASE, PrefixHash, powers, text_slices, winnow
from crimescope.llm.storage import written
from crimescope.plans.workspace import checkpoint_root

SPAN_BYTES = 50
GRAM_BYTES = 16
# Surroundings sorted at once.
SORTED_ROWS = 1 << 16
# Places and ranges packed by document at once.
PACKED_ROWS = 1 << 20
# Buckets of anchors in one partition, of which a task holds one at a time.
PARTITION_BUCKETS = 16


def _bucketed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, each column's values packed."""
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    cuts = np.r_[first, len(order)]
    packed = {
        name: pa.array([values[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
        for name, values in columns.items()
    }
    return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), *packed.values()], names=["bucket", *packed])


def _gathered(batches, kinds: dict):
    """The packed values of one bucket after the other, unpacked. Rows come
    sorted by bucket."""
    parts, held = {name: [] for name in kinds}, None

    def unpacked():
        return {name: np.frombuffer(b"".join(parts[name]), kind) for name, kind in kinds.items()}

    for batch in batches:
        bucket = batch.column(batch.schema.get_field_index("bucket")).to_numpy()
        cuts = _groups(bucket)
        columns = {name: batch.column(batch.schema.get_field_index(name)) for name in kinds}
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if held is not None and bucket[first] != held:
                yield unpacked()
                parts = {name: [] for name in kinds}
            held = bucket[first]
            for name, column in columns.items():
                parts[name] += [x.as_py() for x in column[first:last]]
    if held is not None:
        yield unpacked()


def _groups(keys: np.ndarray) -> np.ndarray:
    """First place of every run of equal keys, and the end."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, np.int64)


def _spread(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.repeat(values, np.diff(cuts))


def _anchors(span: int, gram: int, buckets: int):
    """Anchors of every text. Of anchors that several documents of a slice
    share, only the one of the least id is sent to be compared (state 1); the
    others (state 2) are known to be shared."""

    def anchors(batches):
        for part, data, at in text_slices(batches, "text"):
            grams = PrefixHash(data).windows(gram)
            place = winnow(grams, at, span, gram)
            row = np.searchsorted(at, place, "right") - 1
            ids, prints = part.column(0).to_numpy()[row], grams[place]
            order = np.lexsort((ids, prints))
            prints, ids, place = prints[order], ids[order], (place - at[row])[order].astype(np.uint32)
            cuts = _groups(prints)
            if not len(prints):
                continue
            several = _spread(ids[cuts[:-1]] != ids[cuts[1:] - 1], cuts)
            head = np.zeros(len(prints), bool)
            head[cuts[:-1]] = True
            state = np.where(several, np.where(head, 1, 2), 0).astype(np.uint8)
            bucket = np.where(state == 2, ids.astype(np.uint64), prints >> np.uint64(20)) % np.uint64(buckets)
            yield _bucketed(bucket, {"prints": prints, "ids": ids, "places": place, "states": state})

    return anchors


def _shared(batches):
    """Ids and places of the anchors that several documents hold."""
    for found in _gathered(batches, {"prints": np.uint64, "ids": np.int64, "places": np.uint32, "states": np.uint8}):
        known = found["states"] == 2
        open_ = np.flatnonzero(~known)
        open_ = open_[np.lexsort((found["ids"][open_], found["prints"][open_]))]
        cuts = _groups(found["prints"][open_])
        shared = known.copy()
        if len(open_):
            ids = found["ids"][open_]
            several = _spread(ids[cuts[:-1]] != ids[cuts[1:] - 1], cuts)
            shared[open_] = several | (found["states"][open_] == 1)
        yield {"ids": found["ids"][shared], "places": found["places"][shared]}


def _by_id(found, buckets: int):
    """What a task finds in its anchors, packed by document id. Many anchors are
    packed together, so that rows stay few and long."""
    held, count = [], 0

    def packed():
        columns = {name: np.concatenate([x[name] for x in held]) for name in held[0]}
        return _bucketed(columns["ids"].astype(np.uint64) % np.uint64(buckets), columns)

    for columns in found:
        held.append(columns)
        count += len(columns["ids"])
        if count >= PACKED_ROWS:
            yield packed()
            held, count = [], 0
    if count:
        yield packed()


def _per_id(batches, kinds: dict):
    """One row per id with its values packed."""
    for columns in _gathered(batches, {"ids": np.int64, **kinds}):
        ids = columns.pop("ids")
        order = np.argsort(ids, kind="stable")
        cuts = _groups(ids[order])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[order[cuts[:-1]]])]
            + [pa.array([v[order[x:y]].tobytes() for x, y in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()) for v in columns.values()],
            names=["id", *columns],
        )


def _around(span: int, gram: int, buckets: int):
    """The bytes around every shared anchor: all strings of ``span`` bytes whose
    first least gram it is. Of equal surroundings in a slice, only that of the least id is
    sent on to be sorted; the others are repeats of it (state 2)."""
    side = span - gram
    width = span + side

    def around(batches):
        for part, data, at in text_slices(batches, "text"):
            lists = [np.unique(np.frombuffer(x, np.uint32)) for x in part.column(2).to_pylist()]
            row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            if not len(row):
                continue
            place = np.concatenate(lists).astype(np.int64)
            inside = place + gram <= np.diff(at)[row]
            row, place = row[inside], place[inside]
            before, after = np.minimum(place, side), np.minimum(np.diff(at)[row] - place, span)
            grams = PrefixHash(data).windows(gram)
            here = at[row] + place
            for step in range(side, 0, -1):
                lesser = grams[np.maximum(here - step, 0)] <= grams[here]
                before = np.where(lesser & (step <= place), np.minimum(before, step - 1), before)
                lesser = grams[np.minimum(here + step, len(grams) - 1)] < grams[here]
                after = np.where(lesser & (place + step + gram <= np.diff(at)[row]), np.minimum(after, step + gram - 1), after)
            padded = np.concatenate([np.zeros(side, np.uint8), data, np.zeros(span, np.uint8)])
            text = np.lib.stride_tricks.sliding_window_view(padded, width)[at[row] + place].copy()
            column = np.arange(width)
            text[(column < (side - before)[:, None]) | (column >= (side + after)[:, None])] = 0
            ids = part.column(0).to_numpy()[row]
            whole = PrefixHash(text.ravel()).ranges(np.arange(len(row)) * width, np.arange(1, len(row) + 1) * width)
            whole += (before * 64 + after).astype(np.uint64)
            order = np.lexsort((ids, whole))
            cuts = _groups(whole[order])
            repeat = np.zeros(len(row), bool)
            same = (text[order] == text[order][_spread(cuts[:-1], cuts)]).all(axis=1)
            repeat[order] = same & (ids[order] > _spread(ids[order][cuts[:-1]], cuts))
            prints = PrefixHash(text.ravel()).ranges(np.arange(len(row)) * width + side, np.arange(len(row)) * width + side + gram)
            prints = np.maximum(prints, np.uint64(1))
            enough = before + after >= span
            sent = enough & ~repeat
            yield _bucketed(
                (prints[sent] >> np.uint64(20)) % np.uint64(buckets),
                {"prints": prints[sent], "ids": ids[sent], "places": place[sent].astype(np.uint32), "edges": (before * 64 + after)[sent].astype(np.uint16), "texts": text[sent]},
            )
            gone = enough & repeat
            yield _bucketed(
                ids[gone].astype(np.uint64) % np.uint64(buckets),
                {"prints": np.zeros(gone.sum(), np.uint64), "ids": ids[gone], "places": place[gone].astype(np.uint32), "edges": (before * 64 + after)[gone].astype(np.uint16), "texts": np.zeros((gone.sum(), 0), np.uint8)},
            )

    return around


def _suffix_order(text: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The rows of ``text`` in lexicographic order within each group, by a merge
    sort of all groups at once. Equal rows keep their order."""
    width = text.shape[1]
    hashes = np.zeros((len(text), width + 1), np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(BASE, width), axis=1, out=hashes[:, 1:])
    order = np.arange(len(text))
    hashes, text = hashes.ravel(), text.ravel()

    def ahead(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether row a comes before row b; ``ties`` answers for equal rows."""
        result = ties.copy()
        differ = np.flatnonzero(hashes[a * (width + 1) + width] != hashes[b * (width + 1) + width])
        a, b = a[differ], b[differ]
        common = np.zeros(len(a), np.int64)
        for bit in range(width.bit_length() - 1, -1, -1):
            longer = np.minimum(common + (1 << bit), width)
            common = np.where(hashes[a * (width + 1) + longer] == hashes[b * (width + 1) + longer], longer, common)
        result[differ] = text[a * width + common] < text[b * width + common]
        return result

    size, base = _spread(np.diff(cuts), cuts), _spread(cuts[:-1], cuts)
    run = 1
    while run < size.max(initial=0):
        slot = np.flatnonzero(size > run)
        first, place, row = base[slot], slot - base[slot], order[slot]
        block = place // run
        # Each row's place among the rows of the run that its own is merged with.
        start = np.minimum((block ^ 1) * run, size[slot])
        low, high = start.copy(), np.minimum(start + run, size[slot])
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            before = ahead(order[first[open_] + middle], row[open_], block[open_] % 2 == 1)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        order[first + (block & ~1) * run + place % run + low - start] = row
        run *= 2
    return order


def _common_prefixes(text: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of the rows within their groups, and how many bytes each
    row shares with the one before it (-1 for the first of a group)."""
    text = np.ascontiguousarray(text)
    order = _suffix_order(text, cuts)
    for _ in range(2):
        rows = text[order]
        differ = rows[1:] != rows[:-1]
        at = differ.argmax(axis=1)
        pair = np.arange(len(at))
        shared = np.r_[-1, np.where(differ[pair, at], at, text.shape[1])]
        fallen = np.r_[False, rows[1:][pair, at] < rows[:-1][pair, at]]
        shared[cuts[:-1]], fallen[cuts[:-1]] = -1, False
        if not fallen.any():
            break
        # Different strings with equal hashes led the search astray: sort by the bytes.
        order = np.lexsort((*text.T[::-1], _spread(np.arange(len(cuts) - 1), cuts)))
    return order, shared


def _sorted_suffixes(
    text: np.ndarray, prints: np.ndarray, ids: np.ndarray, before: np.ndarray, after: np.ndarray, span: int, side: int
) -> tuple[np.ndarray, np.ndarray]:
    """For every surrounding, the first and last of its strings (by column)
    that also start in a smaller id; first > last if there is none. Rows come
    sorted by anchor, then id."""
    count, cuts = len(ids), _groups(prints)
    ahead, ahead_shared = _common_prefixes(text[:, side:], cuts)
    back, back_shared = _common_prefixes(text[:, :side][:, ::-1], cuts)
    first, last = np.full(count, text.shape[1]), np.full(count, -1)
    ahead_class, back_class = np.empty(count, np.int64), np.empty(count, np.int64)
    for left in range(side + 1):
        # Strings that start ``left`` bytes before the anchor are equal if both their parts are.
        ahead_class[ahead] = np.cumsum(ahead_shared < span - left)
        back_class[back] = np.cumsum(back_shared < left)
        row = np.flatnonzero((before >= left) & (after >= span - left))
        keys = ahead_class[row] * (count + 1) + back_class[row]
        order = np.argsort(keys, kind="stable")
        least = np.empty(len(row), np.int64)
        same = _groups(keys[order])
        least[order] = _spread(row[order[same[:-1]]], same)
        row = row[ids[row] > ids[least]]
        first[row] = side - left
        last[row] = np.maximum(last[row], side - left)
    return first, last


def _repeats(span: int, gram: int):
    side = span - gram
    kinds = {"prints": np.uint64, "ids": np.int64, "places": np.uint32, "edges": np.uint16, "texts": np.uint8}

    def repeats(batches):
        for held in _gathered(batches, kinds):
            before, after = (held["edges"] // 64).astype(np.int64), (held["edges"] % 64).astype(np.int64)
            place = held["places"].astype(np.int64)
            compared = np.flatnonzero(held["prints"] != 0)
            text = held["texts"].reshape(len(compared), span + side)
            start, end = place - before, place + after
            order = np.lexsort((held["ids"][compared], held["prints"][compared]))
            cuts = _groups(held["prints"][compared][order])
            a = 0
            while a < len(order):
                # Whole anchors, about SORTED_ROWS surroundings at a time.
                b = int(cuts[min(np.searchsorted(cuts, a + SORTED_ROWS), len(cuts) - 1)])
                some = order[a:b]
                rows = compared[some]
                first, last = _sorted_suffixes(text[some], held["prints"][rows], held["ids"][rows], before[rows], after[rows], span, side)
                start[rows], end[rows] = place[rows] - side + first, place[rows] - side + last + span
                a = b
            found = end > start
            yield {"ids": held["ids"][found], "starts": start[found].astype(np.uint32), "ends": end[found].astype(np.uint32)}

    return repeats


def _merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.r_[True, start[1:] > end[:-1]]
    return list(zip(start[new].tolist(), end[np.r_[np.flatnonzero(new)[1:] - 1, len(end) - 1]].tolist(), strict=True))


def remove_repeats(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN_BYTES, keep_text: bool = True,
    carry: tuple = (),
) -> DataFrame:
    """Removes from every text the passages that an earlier document holds.

    Texts are taken as UTF-8 bytes; strings are judged on the input, not on
    what is left. Returns one row per document row: ``id_col``, n_bytes,
    n_removed, spans (removed byte ranges, end excluded), kept_sha256 (of the
    remaining bytes) and, with ``keep_text``, kept (the remaining text, without
    the parts of characters that a range cuts through), then the columns in
    ``carry`` as they are. A null text counts as empty; a text shorter than ``span`` loses nothing. Ids are unique whole
    numbers; a row without an id neither loses nor removes anything.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = parts * PARTITION_BUCKETS

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, "bucket").sortWithinPartitions("bucket")

    texts = documents.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("carried")
    )
    named = texts.select("id", "text").where(F.col("id").isNotNull() & (F.octet_length("text") >= span))
    sent = "bucket int, prints binary, ids binary, places binary"
    anchors = dealt(named.mapInArrow(_anchors(span, GRAM_BYTES, buckets), f"{sent}, states binary"))
    shared = written(
        dealt(anchors.mapInArrow(lambda x: _by_id(_shared(x), parts), "bucket int, ids binary, places binary"))
        .mapInArrow(lambda x: _per_id(x, {"places": np.uint32}), "id long, places binary")
    )
    around = dealt(
        named.join(shared, "id").select("id", "text", "places")
        .mapInArrow(_around(span, GRAM_BYTES, buckets), f"{sent}, edges binary, texts binary")
    )
    repeats = _repeats(span, GRAM_BYTES)
    removed = written(
        dealt(around.mapInArrow(lambda x: _by_id(repeats(x), parts), "bucket int, ids binary, starts binary, ends binary"))
        .mapInArrow(lambda x: _per_id(x, {"starts": np.uint32, "ends": np.uint32}), "id long, starts binary, ends binary")
    )

    def cut(batches):
        for batch in batches:
            rows = []
            for text, starts, ends in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                text, spans = text.encode(), []
                if starts:
                    spans = _merged(*(np.frombuffer(x, np.uint32).astype(np.int64) for x in (starts, ends)))
                    spans = [(a, min(b, len(text))) for a, b in spans if a < len(text)]
                edges = [0, *(x for s in spans for x in s), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in spans], hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if keep_text else None))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            kinds = [pa.int64(), pa.int64(), spans_type, pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True)), batch.column(4)],
                names=["id", "n_bytes", "n_removed", "spans", "kept_sha256", "kept", "carried"],
            )

    schema = StructType.fromDDL(
        "id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_sha256 string, kept string"
    ).add("carried", texts.schema["carried"].dataType)
    result = texts.join(removed, "id", "left").select("id", "text", "starts", "ends", "carried").mapInArrow(cut, schema)
    made = ["n_bytes", "n_removed", "spans", "kept_sha256", *(["kept"] if keep_text else [])]
    return result.select(
        F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), *made, *(F.col("carried")[c].alias(c) for c in carry)
    )
