"""Bounded samples of labelled rows for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_label_sample(rows: DataFrame, label: str, key: str | list[str], per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of ``key``,
    one column or several. Rows of equal keys are chosen together.

    Rows are chosen one by one, so nothing is sorted or gathered; rows without
    a label are left out. The number of labels is taken to be small."""
    keys = [key] if isinstance(key, str) else key
    labelled = rows.where(F.col(label).isNotNull())
    counts = labelled.groupBy(label).count().collect()
    if not counts:
        return labelled
    share = F.create_map(*(F.lit(x) for row in counts for x in (row[0], min(1.0, per_label / row[1]))))
    return labelled.where(F.pmod(F.xxhash64(*keys, F.lit(29)), F.lit(1 << 30)) < share[F.col(label)] * (1 << 30))
