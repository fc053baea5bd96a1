"""Forecasts of districts, regions and the whole that add up."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.functions.months import month_from_index
from crimescope.operators.timeseries import filled_monthly_counts
from crimescope.plans.workspace import stored

# Incidents a month at which a node's own seasons count for half.
SEASON_TRUST = 50


def _region(bases: np.ndarray, own: float, shift: float) -> np.ndarray:
    """District values of one region: base less a common excess, at least 0.

    The excess is that of the region's sum over its base, plus ``shift``."""
    ordered = np.sort(bases)[::-1]
    excess = (np.concatenate([[0.0], np.cumsum(ordered)]) + shift - own) / np.arange(1, len(bases) + 2)
    # As many districts stay above 0 as have a base above the excess.
    used = int(np.argmax(excess >= np.concatenate([ordered, [-np.inf]])))
    return np.maximum(bases - excess[used], 0.0)


def reconcile(districts: np.ndarray, region: np.ndarray, regions: np.ndarray, total: float) -> np.ndarray:
    """Non-negative district values that, summed to regions and the total, are
    closest to all bases by least squares.

    ``region`` gives each district's place in ``regions``. The excess of the
    total over its base grows with the values and lowers them, so halving finds
    where both agree."""
    def values(shift):
        out = np.zeros(len(districts))
        for k, own in enumerate(regions):
            out[region == k] = _region(districts[region == k], own, shift)
        return out

    low, high = -total, float(districts.sum() + regions.sum())
    for _ in range(100):
        shift = (low + high) / 2
        low, high = (shift, high) if values(shift).sum() - total > shift else (low, shift)
    return values((low + high) / 2)


def _adjusted(group: pd.DataFrame) -> pd.DataFrame:
    """One crime type and month: the rows of its districts, regions and total."""
    at = {level: group[group.level == level] for level in ("district", "region", "total")}
    known = {name: k for k, name in enumerate(at["region"].name.fillna(""))}
    region = at["district"].region.fillna("").map(known).to_numpy()
    values = reconcile(at["district"].base.to_numpy(), region, at["region"].base.to_numpy(), float(at["total"].base.iloc[0]))
    sums = np.bincount(region, values, len(known))
    forecast = pd.concat([pd.Series(v, at[level].index) for level, v in (("district", values), ("region", sums), ("total", [sums.sum()]))])
    return group.assign(forecast=forecast)[["level", "name", "crimeType", "month", "base", "forecast"]]


def consistent_forecasts(street: DataFrame, forces: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecasts the next ``horizon`` months per crime type for every district,
    region and the whole, so that districts sum to regions and regions to the whole.

    Each node first gets a forecast of its own from its summed history, base:
    the mean of its last twelve months, times the season of the month. Seasons
    count the more, the more incidents a node has, so large nodes know more
    about them than their parts do. forecast is the closest set of non-negative
    values that add up. Districts without a force share the region null.
    """
    lookup = forces.groupBy(F.translate("slug", "-", " ").alias("districtName")).agg(F.min_by("region_name", "force_id").alias("region"))
    filled = filled_monthly_counts(street).where(F.col("crimeType").isNotNull()).join(lookup, "districtName", "left")
    nodes = F.array(
        F.struct(F.lit("district").alias("level"), F.col("districtName").alias("name"), F.col("region")),
        F.struct(F.lit("region").alias("level"), F.col("region").alias("name"), F.col("region")),
        F.struct(F.lit("total").alias("level"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("region")),
    )
    key = ["level", "name", "region", "crimeType"]
    history = stored(
        filled.select(F.explode(nodes).alias("_node"), "crimeType", "m", "monthCount").select("_node.*", "crimeType", "m", "monthCount")
        .groupBy(*key, "m").agg(F.sum("monthCount").alias("n")), "node-history",
    )
    last = history.select(F.max("m")).scalar()
    ahead = range(1, horizon + 1)
    usual = history.groupBy(*key).agg(
        F.avg("n").alias("_mean"), F.avg(F.when(F.col("m") > last - 12, F.col("n"))).alias("_level"),
        *[F.avg(F.when(F.pmod(F.col("m") - last - h, F.lit(12)) == 0, F.col("n"))).alias(f"_{h}") for h in ahead],
    )
    trust = F.col("_mean") / (F.col("_mean") + SEASON_TRUST)
    season = F.coalesce(F.try_divide(F.col("_f.s"), F.col("_mean")), F.lit(1.0))
    bases = usual.withColumn("_f", F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"_{h}").alias("s")) for h in ahead]))).select(
        *key, month_from_index(last + F.col("_f.h")).alias("month"), (F.col("_level") * (1 + trust * (season - 1))).alias("base")
    )
    # A group has one row per node, however many incidents there are.
    return bases.groupBy("crimeType", "month").applyInPandas(
        _adjusted, "level string, name string, crimeType string, month string, base double, forecast double"
    )
