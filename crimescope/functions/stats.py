"""Exact order statistics as aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_median(column_name: str) -> Column:
    """The ceil(n/2)-th smallest value of the group (``percentile_disc(0.5)``).

    Spark aggregates it as a map from value to count per group, merged across
    tasks, so memory grows with the distinct values (days, months), not rows.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column_name}`)")
