"""Models over the feeds: outcome prediction, area profiles, count forecasts.

All three are fitted and applied with DataFrame aggregations and joins (or
Spark MLlib), so training data never leaves the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.functions.months import is_valid_month, month_from_index
from crimescope.functions.text import canonical_text
from crimescope.operators.history import latest_outcome_per_incident
from crimescope.operators.reconcile import JOIN_KEYS
from crimescope.operators.timeseries import filled_monthly_counts
from crimescope.plans.workspace import checkpoint_root

# ------------------------------------------------------- outcome prediction

# Feature sets from most to least specific.
BACKOFF_LEVELS = [
    ["crimeType", "lsoaCode"],
    ["crimeType", "districtName", "monthOfYear"],
    ["crimeType", "districtName"],
    ["crimeType"],
]

# How many standard deviations a key's own most frequent label must lead the
# overall majority label by, within the key, before it replaces it.
EVIDENCE_SIGMAS = 3.0


def incident_features(street: DataFrame) -> DataFrame:
    """One feature row per incident key: crime type, small area, month.

    An incident with several street rows takes the row with the earliest valid
    month (rows with invalid months only if it has no other).
    """
    keyed = street.where(F.col("crime_id").isNotNull()).withColumnRenamed("crime_id", "crimeId")
    first = keyed.groupBy(*JOIN_KEYS).agg(F.min(F.struct(
        (~is_valid_month(F.col("month"))).alias("invalid"), F.col("month").alias("month"),
        F.col("crime_type").alias("crimeType"), F.col("lsoa_code").alias("lsoaCode"),
    )).alias("f"))
    return first.select(
        *JOIN_KEYS, F.col("f.month").alias("month"), F.col("f.crimeType").alias("crimeType"),
        F.col("f.lsoaCode").alias("lsoaCode"), (~F.col("f.invalid")).alias("validMonth"),
        F.substring(F.col("f.month"), 6, 2).alias("monthOfYear"),
    )


def _overrides(train: DataFrame, keys, overall) -> DataFrame:
    """Keys whose most frequent label clearly beats the overall majority label.

    Within a key, the best label's count b and the majority label's count a
    are compared with a sign test: the key's label is used only when
    b - a > EVIDENCE_SIGMAS * sqrt(a + b). Labels that merely look better in a
    small or noisy key are ignored, so the model never does worse than the
    majority by chasing noise.
    """
    counts = train.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    per_key = counts.groupBy(*keys).agg(
        F.max(F.struct("n", "label")).alias("_best"),
        F.sum(F.when(F.col("label") == overall, F.col("n")).otherwise(0)).alias("_a"),
    )
    b, a = F.col("_best.n"), F.col("_a")
    return per_key.where(
        (F.col("_best.label") != overall) & ((b - a) > F.lit(EVIDENCE_SIGMAS) * F.sqrt(a + b))
    ).select(*keys, F.col("_best.label").alias("label"))


def predict_outcome_category(street: DataFrame, outcomes: DataFrame, split_month: str = "2022-07") -> DataFrame:
    """Predicts each test incident's latest outcome from its features.

    The default is the most frequent training label. A back-off over feature
    sets, from the most specific (crime type and small area) to the least
    (crime type), replaces it by a key's own most frequent label only where
    the training data show that label clearly ahead (see ``_overrides``).
    Training incidents have a street month before ``split_month``; the others
    with a valid month are predicted.
    """
    labels = latest_outcome_per_incident(street, outcomes).where(F.col("latestOutcome").isNotNull())
    data = incident_features(street).join(labels.select(*JOIN_KEYS, F.col("latestOutcome").alias("label")), JOIN_KEYS)
    # The labelled incidents feed five aggregations and the test join: store
    # them once in the checkpoint folder instead of recomputing both feeds.
    checkpoint_root(street.sparkSession)
    data = data.where(F.col("validMonth")).checkpoint()
    train = data.where(F.col("month") < F.lit(split_month))
    test = data.where(F.col("month") >= F.lit(split_month))
    # The overall majority label, read as a scalar subquery.
    overall = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(
        F.max(F.struct("n", "label")).getField("label")
    ).scalar()
    predicted = test
    choices = []
    for i, keys in enumerate(BACKOFF_LEVELS):
        table = _overrides(train, keys, overall).withColumnRenamed("label", f"_p{i}")
        predicted = predicted.join(table, keys, "left")
        choices.append(F.col(f"_p{i}"))
    return predicted.select(
        *JOIN_KEYS, F.coalesce(*choices, overall).alias("predictedOutcome"),
        F.col("label").alias("actualOutcome"),
    )


# ---------------------------------------------------------- area profiles

def area_crime_profile_clusters(street: DataFrame, areas: DataFrame, k: int = 6, seed: int = 7,
                                min_rows: int = 1) -> DataFrame:
    """Groups small areas by the mix of their crime types (k-means on shares).

    Each area becomes a vector of the shares of each canonical crime type among
    its rows; Spark MLlib's k-means groups the vectors. Returns each area's
    cluster, rows, dominant type and its listed name.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    rows = street.where(F.col("lsoa_code").isNotNull() & F.col("crime_type").isNotNull()).select(
        F.col("lsoa_code").alias("lsoaCode"), canonical_text(F.col("crime_type")).alias("type")
    )
    counts = rows.groupBy("lsoaCode", "type").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("lsoaCode").agg(
        F.sum("n").alias("rows"), F.max(F.struct("n", "type")).alias("_top")
    ).where(F.col("rows") >= min_rows)
    shares = counts.join(totals.select("lsoaCode", "rows"), "lsoaCode").withColumn("share", F.col("n") / F.col("rows"))
    wide = shares.groupBy("lsoaCode").pivot("type").agg(F.first("share")).na.fill(0.0)
    # Type names become positional feature columns (they may hold any text).
    types = [c for c in wide.columns if c != "lsoaCode"]
    numbered = wide.select("lsoaCode", *[wide[i + 1].alias(f"f{i}") for i in range(len(types))])
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(len(types))], outputCol="features").transform(numbered)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors).select("lsoaCode", F.col("cluster").cast("int").alias("cluster"))
    names = areas.select(F.col("lsoa_code").alias("lsoaCode"), F.col("lsoa_name").alias("listedName")).dropDuplicates(["lsoaCode"])
    return clustered.join(totals, "lsoaCode").join(names, "lsoaCode", "left").select(
        "lsoaCode", "listedName", "cluster", "rows", F.col("_top.type").alias("dominantType")
    )


# ----------------------------------------------------------------- forecast

def forecast_monthly_counts(street: DataFrame, horizon: int = 3, seasons: int = 3) -> DataFrame:
    """Forecast of the next ``horizon`` months per district and crime type.

    The forecast is the mean of two views of the series: its level (mean of
    the last twelve months) and its season (mean of the same calendar month in
    up to ``seasons`` earlier years). Both are conditional sums over the gap-
    filled monthly series of one pair, computed in a single aggregation.
    """
    checkpoint_root(street.sparkSession)
    filled = filled_monthly_counts(street).where(F.col("crimeType").isNotNull()).checkpoint()
    last = filled.select(F.max("m")).scalar()
    x, m = F.col("monthCount"), F.col("m")
    level = F.avg(F.when(m > last - 12, x))
    aggs = [level.alias("level")]
    for h in range(1, horizon + 1):
        same_month = F.lit(False)
        for y in range(1, seasons + 1):
            same_month = same_month | (m == last + h - 12 * y)
        aggs.append(F.avg(F.when(same_month, x)).alias(f"s{h}"))
    per_pair = filled.groupBy("districtName", "crimeType").agg(*aggs)
    rows = per_pair.select(
        "districtName", "crimeType", "level",
        F.explode(F.array(*[
            F.struct(F.lit(h).alias("h"), F.col(f"s{h}").alias("season")) for h in range(1, horizon + 1)
        ])).alias("f"),
    )
    value = F.when(F.col("f.season").isNull(), F.col("level")).otherwise((F.col("level") + F.col("f.season")) / 2)
    return rows.select(
        "districtName", "crimeType", month_from_index(last + F.col("f.h")).alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast"),
    )
