"""Near-duplicate embeddings by sorted projection passes.

Every pass hashes the vectors with random hyperplanes and sorts them by the
concatenated bits; vectors at a small angle agree in most bits and so tend to
lie close together. Each vector is compared with a bounded window of
neighbours, and pairs that pass the exact cosine test are united over all
passes. Equal vectors count as one until the end. Last, the links inside each
component are counted exactly, in blocks, so that large groups of near copies
lose none to the bounded windows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.llm.components import star_components
from crimescope.plans.workspace import checkpoint_root

THRESHOLD = 0.98
PASSES = 12
WINDOW = 64
BITS = 62
BLOCK_ROWS = 1024


def _matrix(column) -> np.ndarray:
    """A list column of equally long vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codes(passes: int, seed: int):
    def codes(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch.column(2)))
            rng = np.random.default_rng(seed)
            for turn in range(passes):
                bits = unit @ rng.normal(size=(unit.shape[1], BITS)) > 0
                code = bits @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(code), turn, np.int32)), *batch.columns[:2], pa.array(code), batch.column(2)],
                    names=["pass", "id", "kind", "code", "vector"],
                )

    return codes


def _neighbours(window: int, threshold: float):
    def pairs(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            fresh = 0
            if held is not None:
                table, fresh = pa.concat_tables([held, table]).combine_chunks(), held.num_rows
            unit, ids = _unit(_matrix(table["vector"])), table["id"].to_numpy()
            group = np.stack([table["pass"].to_numpy(), table["kind"].to_numpy()])
            found = []
            for step in range(1, min(window, len(ids) - 1) + 1):
                a = np.arange(max(0, fresh - step), len(ids) - step)
                near = np.einsum("ij,ij->i", unit[a], unit[a + step]) >= threshold
                a = a[near & (group[:, a] == group[:, a + step]).all(axis=0)]
                found.append(np.stack([ids[a], ids[a + step]]))
            if found:
                both = np.sort(np.concatenate(found, axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["src", "dst"])
            held = table.slice(max(0, table.num_rows - window))

    return pairs


def _whole_groups(batches, keys: list[str]):
    """Re-cuts sorted batches so that each holds whole groups of ``keys``."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        key = np.stack([table[k].to_numpy() for k in keys])
        last = int(np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])[-1])
        if last:
            yield table.slice(0, last).combine_chunks()
        held = table.slice(last)
    if held is not None:
        yield held.combine_chunks()


def _count_links(threshold: float):
    keys = ["component", "low", "high"]

    def count(batches):
        for table in _whole_groups(batches, keys):
            key = np.stack([table[k].to_numpy() for k in keys])
            unit, ids = _unit(_matrix(table["vector"])), table["id"].to_numpy()
            copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
            links = np.zeros(len(ids), np.int64)
            cuts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0), True])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                near = unit[a:b] @ unit[a:b].T >= threshold
                if key[1, a] != key[2, a]:
                    near &= block[a:b, None] != block[None, a:b]
                links[a:b] = near @ copies[a:b]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["id", "links"])

    return count


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    threshold: float = THRESHOLD, passes: int = PASSES, window: int = WINDOW, seed: int = 11,
) -> DataFrame:
    """Links between vectors of one label whose cosine is ``threshold`` or more.

    Returns one row per vector row: ``id_col``, n_links (other vectors linked
    directly), component_id (the least id reachable by links) and kept (whether
    that is the row's own id). Vectors that are null, empty or zero, that hold
    null or non-finite components, or whose label is null link with nothing.
    Only vectors of the same length are compared. Ids are whole numbers; rows
    that repeat an id and vector are copies of one another.

    A pair between two components is missed only if no pass brings any of
    their members within ``window`` places; more passes make that rarer.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    double = F.col(vector_col).cast("array<double>")
    fit = F.coalesce(
        F.col(label_col).isNotNull() & F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(double, lambda x: x != 0), F.lit(False),
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.when(fit, double).alias("vector"),
        F.when(fit, F.xxhash64(F.col(label_col).cast("string"), F.size(double))).alias("kind"),
    )
    groups = rows.where("vector is not null").groupBy("kind", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    shape = "pass int, id long, kind long, code long, vector array<double>"
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coded = groups.select("id", "kind", "vector").repartition(ranges, "id").sortWithinPartitions("kind", "id")
    pairs = (
        _each_length(coded, _codes(passes, seed), shape).repartitionByRange(ranges, "pass", "kind", "code", "id")
        .sortWithinPartitions("pass", "kind", "code", "id")
    )
    links = _each_length(pairs, _neighbours(window, threshold), "src long, dst long").distinct().checkpoint()
    components = star_components(links)

    # Each block of a component meets each other block, and itself, once.
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    met = (
        groups.join(components.join(sizes, "component"), "id").withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "copies", "vector")
        .repartition(ranges, "component", "low", "high").sortWithinPartitions("component", "low", "high")
    )
    counted = _each_length(met, _count_links(threshold), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    known = groups.join(components, "id", "left").join(counted, "id", "left").select(
        "kind", "vector", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"),
    )
    return rows.join(known, ["kind", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )


def _each_length(rows: DataFrame, work, schema: str) -> DataFrame:
    """``mapInArrow`` with batches cut where the vectors' length changes."""

    def cut(batches):
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("vector"))
            sizes = np.diff(vectors.offsets.to_numpy())
            cuts = np.r_[0, np.flatnonzero(sizes[1:] != sizes[:-1]) + 1, len(sizes)] if len(sizes) else []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield int(sizes[a]), batch.slice(a, b - a)

    def run(batches):
        pending = cut(batches)
        first = next(pending, None)
        while first is not None:
            size, following = first[0], []

            def same(start):
                yield start
                for n, batch in pending:
                    if n != size:
                        following.append((n, batch))
                        return
                    yield batch

            yield from work(same(first[1]))
            first = following[0] if following else None

    return rows.mapInArrow(run, schema)
