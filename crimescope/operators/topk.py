"""Top-k per group with ties kept, without sorting a whole group in one task.

``rank`` is 1 plus the number of the group's members with a strictly greater
value, so every member tied at the boundary is kept. A member whose rank in
the whole group is at most k also has rank at most k inside any subset of the
group holding it. The members are therefore first spread over ``buckets``
sub-groups by a hash of their identity, cut to rank <= k inside each, and only
the survivors (at most about buckets x k per group, plus ties) are ranked over
the whole group. A group holding a third of all rows is thus sorted in
``buckets`` tasks, not one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols, member_cols, value_col: str, k: int,
                    buckets: int = 64) -> DataFrame:
    """Rows of ``df`` whose ``value_col`` ranks within the top ``k`` of their group.

    Adds ``rank`` (int). ``member_cols`` identify a member inside its group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in member_cols]), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(value_col).desc())
    survivors = staged.withColumn("_local", F.rank().over(local)).where(F.col("_local") <= k)
    whole = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    ranked = survivors.withColumn("rank", F.rank().over(whole).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("_bucket", "_local")
