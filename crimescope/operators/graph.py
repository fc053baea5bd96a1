"""Connected components by alternating star steps.

A large-star step links every vertex's greater neighbours to its least
neighbour, a small-star step does so with its lesser ones. Both keep the
components, and repeated in turn they leave one star per component, centred on
its least vertex, in far fewer steps than the component is wide. Edges never
grow in number beyond the vertices and edges there were, and no step gathers a
component in one task.

Each step's edges are written below the session's checkpoint folder and read
back. That bounds the lineage and tells Spark their size: its estimates, kept
by a checkpoint, would multiply from step to step until the number alone fills
the driver's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.plans.workspace import stored


def _with_least(edges: DataFrame, group_cols) -> DataFrame:
    least = edges.groupBy(*group_cols, "u").agg(F.min("v").alias("least"))
    return edges.join(least, [*group_cols, "u"])


def component_stars(links: DataFrame, group_cols=()) -> DataFrame:
    """``links`` has ``group_cols``, src and dst (ids of the same group, of any
    orderable type). Returns u and v, for every linked id but the least of its
    component that id and the least."""
    keys = list(group_cols)
    edges = stored(
        links.where("src <> dst").select(*keys, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both, keys).where("v > u").select(*keys, F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        small = _with_least(large, keys)
        edges = stored(
            small.where("v <> least").select(*keys, F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(small.select(*keys, "u", F.col("least").alias("v"))).distinct(), "edges"
        )
        # Stars all: the same edges as a step before.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*keys, "u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def connected_components(vertices: DataFrame, edges: DataFrame, group_cols) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has ``group_cols`` and ``id`` (any orderable type, unique
    within a group). ``edges`` has ``group_cols``, ``src`` and ``dst`` (ids of
    the same group); they are treated as undirected. Returns the vertices with
    ``label``.
    """
    stars = component_stars(edges, group_cols).withColumnsRenamed({"u": "id", "v": "label"})
    return vertices.select(*group_cols, "id").join(stars, [*group_cols, "id"], "left").select(
        *group_cols, "id", F.coalesce("label", "id").alias("label")
    )
