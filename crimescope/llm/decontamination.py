"""Benchmark passages in training documents, found by winnowing.

Of every window of ``span`` words, the word gram with the least hash is kept as
a fingerprint. The choice depends on the window alone, so a window that a
document shares with a benchmark item keeps the same gram in both, and a join
on fingerprints misses no shared window. A fingerprint is joined by the windows
it may stand for, not by itself, so a common phrase in many items and documents
pairs only those that also share the words around it. Each hit is then extended
word by word to both sides; it counts if it covers a whole window.

Benchmark fingerprints also set bits in a bitmap of fixed size. Documents send
only fingerprints whose bit is set to the join, each with the words around it.
However large the benchmark, the bitmap stays as small: with more bits set, it
only lets more fingerprints through.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.llm.grams import STEP, byte_table, gram_hashes, mix, row_of, text_slices, winnow, word_hashes
from crimescope.plans.workspace import checkpoint_root

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
NOT_IN_WORDS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
SPAN_WORDS = 10
BITMAP_BITS = 1 << 24


def _around(words: np.ndarray, first: np.ndarray, at: np.ndarray, before: int, size: int, edge: int) -> np.ndarray:
    """Hashes of the words from ``before`` before each position on; places
    outside the position's row hold ``edge``."""
    row = np.searchsorted(first, at, "right") - 1
    place = at[:, None] + np.arange(-before, size)
    outside = (place < first[row][:, None]) | (place >= first[row + 1][:, None])
    found = words[np.clip(place, 0, max(len(words) - 1, 0))] if len(words) else np.zeros(place.shape, np.uint64)
    found[outside] = edge
    return found


def _prints(words, first, span: int, gram: int, short: list[int], whole_rows: bool):
    """Positions, hashes and lengths in words of a slice's fingerprints: winnowed
    grams, and for items of fewer than ``span`` words the whole item. Documents
    offer every gram of the lengths in ``short``."""
    grams = gram_hashes(words, gram)
    at = winnow(grams, first, span, gram)
    found = [(at, grams[at], np.full(len(at), gram))]
    size = np.diff(first)
    for n in range(1, span) if whole_rows else short:
        hashes = gram_hashes(words, n)
        if whole_rows:
            at = first[:-1][size == n]
        else:
            at = np.arange(len(hashes))
            row = np.searchsorted(first, at, "right") - 1
            at = at[at + n <= first[row + 1]]
        # Salted, since an item of so few words is another thing than a gram.
        found.append((at, mix(hashes[at] + STEP), np.full(len(at), n)))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _fingerprints(rows: DataFrame, span: int, gram: int, short: list[int], bitmap: np.ndarray | None) -> DataFrame:
    """One row per input row (id, n_words) with its fingerprints as a list."""
    in_word = byte_table(NOT_IN_WORDS)
    side = span - gram

    def found(batches):
        for part, data, at in text_slices(batches, "text"):
            words, first = word_hashes(data, at, in_word)
            place, prints, size = _prints(words, first, span, gram, short, bitmap is None)
            if bitmap is not None:
                bit = prints % np.uint64(BITMAP_BITS)
                known = (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                place, prints, size = place[known], prints[known], size[known]
            order = np.argsort(place, kind="stable")
            place, prints, size = place[order], prints[order], size[order]
            # The two sides mark their edges differently, so edges never match.
            around = _around(words, first, place, side, gram + side, 0 if bitmap is None else 1)
            row = np.searchsorted(first, place, "right") - 1
            cells = pa.StructArray.from_arrays(
                [
                    pa.array(place - first[row], pa.int64()), pa.array(prints.view(np.int64)), pa.array(size, pa.int32()),
                    pa.array([x.tobytes() for x in around], pa.binary()),
                ],
                names=["at", "print", "size", "around"],
            )
            ends = np.searchsorted(row, np.arange(part.num_rows + 1), "left").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), cells)],
                names=["id", "n_words", "prints"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(found, f"id {kind}, n_words long, prints array<struct<at: long, print: long, size: int, around: binary>>")


def _bitmap(prints: DataFrame) -> np.ndarray:
    """Bits of all fingerprints, packed; at most BITMAP_BITS / 8 bytes on the driver."""
    slot = F.col("print").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    parts = prints.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(row.bits, np.uint8)
        bitmap[(row.part - 1) * len(bits) : row.part * len(bits)] = bits
    return bitmap


def _extend(side: int, gram: int, span: int):
    def extend(batches):
        for batch in batches:
            pick = lambda name: batch.column(batch.schema.get_field_index(name))
            a, b = (np.frombuffer(b"".join(pick(c).to_pylist()), np.uint64).reshape(-1, side + gram + side) for c in ("around", "item_around"))
            size, at = pick("size").to_numpy(), pick("at").to_numpy()
            same = a == b
            left = np.cumprod(same[:, :side][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, side + gram :], axis=1).sum(axis=1)
            # A whole short item needs no more; a long one must fill a window.
            short = pick("item_words").to_numpy() < span
            left, right = np.where(short, 0, left), np.where(short, 0, right)
            good = short | (same[:, side : side + gram].all(axis=1) & (left + size + right >= span))
            yield pa.RecordBatch.from_arrays(
                [pick("id").filter(pa.array(good)), pick("item").filter(pa.array(good)), pa.array((at - left)[good]), pa.array((at + size + right)[good])],
                names=["id", "item", "start", "end"],
            )

    return extend


def shared_spans(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", span: int = SPAN_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Stretches of words that documents share with benchmark items.

    Shared are all runs of ``span`` words of an item, and whole items of fewer
    words. Words are compared without regard to ASCII case.

    Returns the documents (id, n_words; one row per document row) and the spans
    (id, item, start, end: words of the document, end excluded). A document's
    spans for one item may overlap, and together cover exactly the words shared
    with it. Null and empty texts share nothing; an item without an id is
    compared like any other and has a null item.
    """
    checkpoint_root(documents.sparkSession)
    gram = (span + 1) // 2
    side = span - gram
    columns = lambda df, i, t: df.select(F.col(i).alias("id"), F.col(t).alias("text"))
    items = _fingerprints(columns(benchmark, item_col, item_text_col), span, gram, [], None)
    items = items.select(F.col("id").alias("item"), F.col("n_words").alias("item_words"), F.explode("prints").alias("p")).select(
        "item", "item_words", F.col("p.print").alias("print"), F.col("p.size").alias("size"), F.col("p.around").alias("item_around")
    ).distinct().checkpoint()
    short = sorted(r[0] for r in items.where(F.col("item_words") < span).select("size").distinct().collect())
    read = _fingerprints(columns(documents, id_col, text_col), span, gram, short, _bitmap(items)).checkpoint()
    # Edges differ between the two sides, so windows that reach over them never match.
    windows = lambda around: [F.xxhash64(F.substring(around, 8 * k + 1, 8 * span)) for k in range(side + 1)]
    whole = F.when(F.col("item_words") < span, F.array("print")).otherwise(F.array(*windows("item_around")))
    known = items.withColumn("key", F.explode(F.array_distinct(whole))).drop("print")
    sent = read.select("id", F.explode("prints").alias("p")).select("id", "p.*")
    hits = sent.withColumn("key", F.explode(F.array_distinct(F.array("print", *windows("around"))))).join(known, ["key", "size"])
    kinds = f"id {documents.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_col].dataType.simpleString()}"
    return read.select("id", "n_words"), hits.mapInArrow(_extend(side, gram, span), f"{kinds}, start long, end long")


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """How much of every document is benchmark text (see ``shared_spans``).

    Returns one row per document row: ``id_col``, n_words, n_hit (words inside
    a shared span) and items (sorted ids, as text, of the items shared with).
    Rows that repeat an id are taken for copies of one document."""
    read, spans = shared_spans(documents, benchmark, id_col, **columns)
    found = spans.groupBy("id", "start", "end").agg(F.collect_set(F.col("item").cast("string")).alias("items"))
    words = found.select("id", F.explode(F.sequence("start", F.col("end") - 1)).alias("word")).distinct().groupBy("id").agg(F.count("word").alias("n_hit"))
    items = found.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    both = words.join(items, "id").withColumnRenamed("id", "_id")
    return read.join(both, F.col("id") == F.col("_id"), "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
