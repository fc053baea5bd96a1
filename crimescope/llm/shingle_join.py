"""Near-duplicate texts: an exact Jaccard join on word shingles.

Texts with equal shingle sets count as one. All shingles have one order, rare
ones first, and two sets that are similar enough share at least two shingles
among the first few of each (the extended prefix). Only these are indexed. A
rare shingle brings its few texts together by itself. A frequent one would
bring too many, so texts are indexed by pairs of frequent shingles instead.
Every candidate is verified on the whole sets.

Large groups of near copies would still give a pair for any two members. Since
groups are wanted, not pairs, each indexed bucket first compares its members
with its most typical one only; buckets whose members are all connected by then
have nothing left to tell, and only the others go on to the exact comparison.
Nowhere do two texts meet whose sizes, or whose shingles ahead of the first
shared one, rule out that they are similar enough.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimescope.llm.components import star_components
from crimescope.llm.grams import WHITE_SPACE, byte_table, gram_hashes, mix, text_slices, word_hashes
from crimescope.llm.storage import free_shuffles
from crimescope.plans.workspace import checkpoint_root

# Shingles are counted in so many slots; a shared slot only worsens the order.
COUNT_SLOTS = 1 << 20
COUNT_PARTS = 64
# A shingle in more prefixes than this is frequent.
FREQUENT = 24


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct word shingles, rows in order, and each
    row's number of them. A row of fewer words has one shingle of all of them;
    a row without words has none."""
    words, first = word_hashes(data, at, byte_table(WHITE_SPACE))
    count = np.diff(first)
    rows, hashes = [], []
    for n in range(1, size + 1):
        grams = gram_hashes(words, n)
        if n == size:
            start = np.arange(len(grams))
            row = np.searchsorted(first, start, "right") - 1
            inside = start + n <= first[row + 1]
            row, start = row[inside], start[inside]
        else:
            row = np.flatnonzero(count == n)
            start = first[row]
        rows.append(row)
        hashes.append(grams[start])
    row, shingle = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])] if len(row) else np.zeros(0, bool)
    return shingle[new], np.bincount(row[new], minlength=len(count))


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """Documents per slot of shingles, over all texts; a fixed COUNT_SLOTS numbers."""
    width = COUNT_SLOTS // COUNT_PARTS

    def count(batches):
        total = np.zeros(COUNT_SLOTS, np.int64)
        for _, data, at in text_slices(batches, "text"):
            total += np.bincount((shingle_sets(data, at, size)[0] % np.uint64(COUNT_SLOTS)).astype(np.int64), minlength=COUNT_SLOTS)
        parts = [total[k * width : (k + 1) * width].tobytes() for k in range(COUNT_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts)], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
        return pa.table({"part": table["part"].slice(0, 1), "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    parts = texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    for row in parts:
        counts[row.part * width : (row.part + 1) * width] = np.frombuffer(row.counts, np.int64)
    return counts


def _prefixes(texts: DataFrame, size: int, percent: int, kind: str) -> DataFrame:
    """Size, signature and extended prefix of every text's shingle set."""
    spark = texts.sparkSession
    classes = spark.sparkContext.broadcast(np.log2(np.maximum(_shingle_counts(texts.select("text"), size), 1)).astype(np.uint8))

    def prefixes(batches):
        for part, data, at in text_slices(batches, "text"):
            shingles, count = shingle_sets(data, at, size)
            row = np.repeat(np.arange(len(count)), count)
            first = np.cumsum(count) - count
            order = np.lexsort((shingles, classes.value[(shingles % np.uint64(COUNT_SLOTS)).astype(np.int64)], row))
            least = -(-percent * count // 100)
            prefix = np.minimum(count, count - least + 2)
            kept = order[(np.arange(len(row)) - first[row]) < prefix[row]]
            ends = np.r_[0, np.cumsum(prefix)].astype(np.int32)
            # Two sums of hashes, whatever the order, tell one set from another.
            sums = [np.r_[np.uint64(0), np.cumsum(x, dtype=np.uint64)] for x in (mix(shingles), mix(~shingles))]
            marks = [(x[first + count] - x[first]).view(np.int64) for x in sums]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(count.astype(np.int64)), *map(pa.array, marks), pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles[kept].view(np.int64)))],
                names=["id", "n", "mark", "mark2", "prefix"],
            )

    return texts.mapInArrow(prefixes, f"id {kind}, n long, mark long, mark2 long, prefix array<long>")


def _sets(texts: DataFrame, size: int, kind: str) -> DataFrame:
    def sets(batches):
        for part, data, at in text_slices(batches, "text"):
            shingles, count = shingle_sets(data, at, size)
            ends = np.cumsum(count)
            blobs = [shingles[e - n : e].tobytes() for e, n in zip(ends, count, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(blobs, pa.binary())], names=["id", "shingles"])

    return texts.mapInArrow(sets, f"id {kind}, shingles binary")


def _verified(pairs: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int, kind: str) -> DataFrame:
    """Pairs (src, dst) whose whole sets are similar enough. Only pairs that
    share two shingles in their prefixes, as all similar ones do, get that far."""

    def similar(batches):
        for batch in batches:
            good = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                good.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).filter(pa.array(good, pa.bool_())) for k in (0, 1)], names=["src", "dst"]
            )

    prefix = lambda end, name: groups.select(F.col("rep").alias(end), F.col("prefix").alias(name))
    both = pairs.join(prefix("src", "a"), "src").join(prefix("dst", "b"), "dst")
    pairs = both.where(F.size(F.array_intersect("a", "b")) >= 2).select("src", "dst").checkpoint()
    free_shuffles(texts.sparkSession)
    paired = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    sets = _sets(texts.join(paired, "id"), size, kind).checkpoint()
    free_shuffles(texts.sparkSession)
    one = sets.select(F.col("id").alias("src"), F.col("shingles").alias("a"))
    other = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b"))
    return pairs.join(one, "src").join(other, "dst").select("src", "dst", "a", "b").mapInArrow(similar, f"src {kind}, dst {kind}")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80,
) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, compared without regard
    to ASCII case; a text's set holds its distinct runs of ``shingle`` words,
    or all of its words as one if it has fewer.

    Returns one row per document row: ``id_col``, n_shingles and component_id
    (the least id reachable by links, its own included). Null and empty texts
    and texts without words have no shingles and link with nothing. Ids are
    unique; ``percent`` is above 50.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    checkpoint_root(documents.sparkSession)
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = _prefixes(texts, shingle, percent, kind).checkpoint()
    equal = ["n", "mark", "mark2"]
    groups = read.where("n > 0").groupBy(*equal).agg(F.min("id").alias("rep"), F.min_by("prefix", "id").alias("prefix")).checkpoint()
    entries = groups.select(F.col("rep").alias("id"), "n", F.posexplode("prefix").alias("at", "token"))
    shared = entries.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    index = entries.join(shared, "token").checkpoint()
    free_shuffles(documents.sparkSession)

    placed = index.withColumn("component", F.col("id"))
    # The fewer rarer shingles a text has before this one, the more typical it is.
    typical = placed.groupBy("token").agg(F.min(F.struct("at", "id", "n")).alias("_typical"))
    centres = typical.select("token", *(F.col("_typical")[c].alias(f"{c}2") for c in ("id", "n", "at")))
    links = _verified(_pairs(_meet(placed, centres, ["token"], percent, F.lit(0))), groups, texts, shingle, percent, kind).checkpoint()
    components = _components(index, links)
    placed = index.join(components, "id")
    more = _verified(_all_pairs(placed, percent), groups, texts, shingle, percent, kind).checkpoint()
    if not more.isEmpty():
        components = _components(index, links.unionByName(more))
    free_shuffles(documents.sparkSession)
    known = groups.select(*equal, "rep").join(components.withColumnRenamed("id", "rep"), "rep", "left").select(*equal, F.coalesce("component", "rep").alias("component"))
    return read.join(known, equal, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _components(index: DataFrame, links: DataFrame) -> DataFrame:
    """The component of every text in the index."""
    found = index.select("id").distinct().join(star_components(links), "id", "left")
    return found.select("id", F.coalesce("component", "id").alias("component")).checkpoint()


def _meet(one: DataFrame, other: DataFrame, keys: list[str], percent: int, earlier: Column) -> DataFrame:
    """Joins entries (id, n, at) with others (id2, n2, at2) of equal keys that can
    be similar enough if two sets share at most ``earlier`` of the shingles
    before the key."""
    other = other.select(*(F.col(k).alias(f"_{k}") for k in keys), *(c for c in other.columns if c not in keys))
    most = F.least(F.col("n") - F.col("at"), F.col("n2") - F.col("at2")) + F.least("at", "at2", earlier)
    rule = (F.col("id") != F.col("id2")) & (most * 100 >= (F.col("n") + F.col("n2") - most) * percent)
    if "component2" in other.columns:
        rule &= (F.col("component") != F.col("component2")) & (F.col("id") < F.col("id2"))
    for k in keys:
        rule &= F.col(k) == F.col(f"_{k}")
    return one.join(other, rule)


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("id", "id2").alias("src"), F.greatest("id", "id2").alias("dst")).distinct()


def _mixed(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Entries whose bucket holds texts of several components."""
    several = entries.groupBy(*keys).agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low <> _high")
    return entries.join(several.select(*keys), keys)


def _all_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts in different components that share a rare shingle or
    two frequent ones and can be similar enough.

    Of the first two shingles that a pair shares, either both are frequent or
    one is rare. So a combination need only count from the first on, but a rare
    shingle may have one shared shingle, a frequent one, before it."""
    columns = ["id", "n", "component", "at"]
    placed = _mixed(placed, ["token"])
    rare = placed.where(F.col("texts") <= FREQUENT).select("token", F.lit(0).cast("long").alias("token2"), *columns)
    frequent = placed.where(F.col("texts") > FREQUENT).groupBy("id", "n", "component").agg(
        F.array_sort(F.collect_list(F.struct("at", "token"))).alias("tokens")
    )
    combined = frequent.select("id", "n", "component", "tokens", F.posexplode("tokens").alias("place", "first")).select(
        F.col("first.token").alias("token"), F.explode(F.slice("tokens", F.col("place") + 2, F.size("tokens"))).alias("second"),
        "id", "n", "component", F.col("first.at").alias("at"),
    )
    keys = ["token", "token2"]
    entries = _mixed(rare.unionByName(combined.select("token", F.col("second.token").alias("token2"), *columns)), keys)
    earlier = F.when(F.col("token2") == 0, 1).otherwise(0)
    return _pairs(_meet(entries, entries.select(*keys, *(F.col(c).alias(f"{c}2") for c in columns)), keys, percent, earlier))
