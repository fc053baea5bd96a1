"""What changed in the crimes table between two states of its feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.operators.reconcile import JOIN_KEYS, build_crimes
from crimescope.schemas import CRIMES_COLUMNS


def crimes_changes(street: DataFrame, outcomes: DataFrame, cutoff) -> DataFrame:
    """Signed difference of the crimes tables after and before ``cutoff``.

    Both feeds are in the feed shape with ``published_at``; the earlier table
    comes from the rows published before ``cutoff``, a timestamp or a text that
    casts to one. Returns each distinct crimes row that the tables do not hold
    equally often, with change ("added" or "removed") and copies, by how many.
    The earlier table plus the added and minus the removed copies is the later
    one.

    Only incidents that later rows touch can change, so only these are
    reconciled, once for each state. A later row without an id is an added row.
    """
    old = F.coalesce(F.col("published_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    later = lambda feed: feed.where(~old & F.col("crimeId").isNotNull()).select(*JOIN_KEYS)
    touched = later(street).unionByName(later(outcomes)).distinct()
    incidents, known = street.join(touched, JOIN_KEYS, "left_semi"), outcomes.join(touched, JOIN_KEYS, "left_semi")
    after = build_crimes(incidents, known).withColumn("_sign", F.lit(1))
    before = build_crimes(incidents.where(old), known.where(old)).withColumn("_sign", F.lit(-1))
    unkeyed = street.where(~old & F.col("crimeId").isNull()).select(*CRIMES_COLUMNS, F.lit(1).alias("_sign"))
    balance = after.unionByName(before).unionByName(unkeyed).groupBy(*CRIMES_COLUMNS).agg(F.sum("_sign").alias("_balance"))
    return balance.where("_balance <> 0").select(
        *CRIMES_COLUMNS, F.when(F.col("_balance") > 0, "added").otherwise("removed").alias("change"), F.abs("_balance").alias("copies")
    )
