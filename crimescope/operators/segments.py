"""Periods of steady level in monthly counts."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.functions.months import is_valid_month

MIN_MONTHS = 3
# Total costs closer than this count as equal.
TIE = 1e-6


def _cost(rows: int, months: int) -> float:
    """Twice the negative log-likelihood of ``rows`` events spread evenly, without constants."""
    return -2 * rows * math.log(rows / months) if rows else 0.0


def best_segments(counts: list[int], penalty: float, least: int = MIN_MONTHS) -> list[int]:
    """Ends (exclusive) of the segments with the least total cost.

    A segment has at least ``least`` months, unless it is the whole series, and
    each one after the first costs ``penalty``. Of equally cheap splits the one
    with fewer segments wins, then the one that ends a segment earlier where
    they first differ.
    """
    n, sums = len(counts), [0]
    for count in counts:
        sums.append(sums[-1] + count)
    # rest[k][i]: least cost of months i.. in k segments.
    rest = [{i: _cost(sums[n] - sums[i], n - i) for i in range(n) if n - i >= least or i == 0}]
    for k in range(2, n // least + 1):
        rest.append({
            i: min(_cost(sums[j] - sums[i], j - i) + penalty + rest[-1][j] for j in range(i + least, n - (k - 1) * least + 1))
            for i in range(n - k * least + 1)
        })
    lowest = min(level[0] for level in rest)
    pieces = next(k for k, level in enumerate(rest) if level[0] <= lowest + TIE)
    ends, at, spent = [], 0, 0.0
    for k in range(pieces, 0, -1):
        for j in range(at + least, n - k * least + 1):
            own = spent + _cost(sums[j] - sums[at], j - at) + penalty
            if own + rest[k - 1][j] <= lowest + TIE:
                ends.append(j)
                at, spent = j, own
                break
    return [*ends, n]


def count_change_points(street: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Splits each district's and crime type's monthly counts where their level shifts.

    Months are those for which the district delivered a street file, so a
    missing delivery is no drop. Returns one row per segment: firstMonth,
    lastMonth, months, incidents and monthlyMean. Rows of other months are left
    out; a null crime type is one of its own.

    Only counts reach Python, one short series for each group.
    """
    delivered = feed_files.where((F.col("feed") == "street") & is_valid_month(F.col("period"))).select(
        F.translate("force_slug", "-", " ").alias("districtName"), F.col("period").alias("month")
    ).distinct()
    calendar = delivered.groupBy("districtName").agg(F.sort_array(F.collect_set("month")).alias("_months"))
    counts = street.groupBy("districtName", F.col("crime_type").alias("crimeType"), "month").agg(F.count(F.lit(1)).alias("_n"))
    series = counts.join(delivered, ["districtName", "month"], "left_semi").groupBy("districtName", "crimeType").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "_n"))).alias("_counts")
    ).join(calendar, "districtName").select(
        "districtName", "crimeType", "_months", F.expr("transform(_months, m -> coalesce(try_element_at(_counts, m), 0L))").alias("_series")
    )

    def split(batches):
        for batch in batches:
            rows = []
            for district, crime, months, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                start = 0
                for end in best_segments(counts, 2 * math.log(len(months))):
                    total = sum(counts[start:end])
                    rows.append((district, crime, months[start], months[end - 1], end - start, total, total / (end - start)))
                    start = end
            if rows:
                kinds = [*[pa.string()] * 4, pa.int32(), pa.int64(), pa.float64()]
                names = ["districtName", "crimeType", "firstMonth", "lastMonth", "months", "incidents", "monthlyMean"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return series.mapInArrow(
        split, "districtName string, crimeType string, firstMonth string, lastMonth string, months int, incidents long, monthlyMean double"
    )
