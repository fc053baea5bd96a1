"""Spatial views of the street feed: nearest small area, hot regions,
density clusters, k-means centres and repeated-report candidates.

Neighbour searches go through grid cells: each point meets only the points
or centroids of the cells around it, never every other point of its group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.functions.geo import cell_index, degrees, euclidean
from crimescope.functions.text import is_plain_decimal
from crimescope.operators.graph import connected_components
from crimescope.plans.workspace import checkpoint_root, stored

# The 3 x 3 block of grid cells around a cell, the cell itself included.
_BLOCK = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)]


# Half of it: two adjacent cells meet from one side only.
_HALF_BLOCK = [offset for offset in _BLOCK if offset >= (0, 0)]


def _block_offsets(block=_BLOCK):
    return F.explode(F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in block]))


def located_points(street: DataFrame) -> DataFrame:
    """Street rows whose latitude and longitude are both plain decimals."""
    return street.where(is_plain_decimal(F.col("latitude")) & is_plain_decimal(F.col("longitude")))


# -------------------------------------------------------------- nearest area

def nearest_lsoa_for_points(street: DataFrame, areas: DataFrame, cell: float = 0.02,
                            coarse_cell: float = 0.25, max_coarse_cells: int = 20_000) -> DataFrame:
    """Each distinct valid point with the small area whose centre is nearest.

    Two exact steps, both without pairing points with every centroid:

    1. A grid of ``cell`` degrees: each point meets the centroids of the 3 x 3
       cells around it. The block holds every centroid within ``cell`` of the
       point, so when the best one found is closer than that, it is the
       nearest (ties to the smaller code) and the point is settled.
    2. The few points left (far from every centroid, such as swapped
       coordinates) use a summary of the centroids per coarse cell: the box
       of its centroids. For a point, every box gives a lower and an upper
       bound on the distance to its centroids; only cells whose lower bound
       does not exceed the smallest upper bound can hold the nearest centroid,
       and the point meets the centroids of those cells only. The summary is
       at most ``max_coarse_cells`` rows (the cell size doubles until it is),
       read once as a scalar subquery.
    """
    checkpoint_root(street.sparkSession)
    lat, lon = degrees(F.col("latitude")), degrees(F.col("longitude"))
    points = (
        located_points(street).select("latitude", "longitude").distinct()
        .where((lat >= -90) & (lat <= 90) & (lon >= -180) & (lon <= 180))
        .withColumn("_lat", lat).withColumn("_lon", lon)
    ).checkpoint()
    centres = areas.select(
        F.col("lsoa_code").alias("lsoaCode"), F.col("centroid_latitude").alias("_clat"),
        F.col("centroid_longitude").alias("_clon"),
    )
    nearest = F.min(F.struct(
        euclidean(F.col("_lat"), F.col("_lon"), F.col("_clat"), F.col("_clon")).alias("d"), F.col("lsoaCode").alias("c")
    )).alias("_best")

    # Step 1: the 3 x 3 block of fine cells around each point.
    fine = centres.select("*", F.floor(F.col("_clat") / cell).alias("_gx"), F.floor(F.col("_clon") / cell).alias("_gy"))
    probes = points.select("latitude", "longitude", "_lat", "_lon", _block_offsets().alias("_o")).select(
        "latitude", "longitude", "_lat", "_lon",
        (F.floor(F.col("_lat") / cell) + F.col("_o.dr")).alias("_gx"),
        (F.floor(F.col("_lon") / cell) + F.col("_o.dc")).alias("_gy"),
    )
    best = probes.join(fine, ["_gx", "_gy"]).groupBy("latitude", "longitude").agg(nearest)
    settled = best.where(F.col("_best.d") < F.lit(cell * (1 - 1e-9))).select(
        "latitude", "longitude", F.col("_best.c").alias("lsoaCode"), F.col("_best.d").alias("distance")
    ).checkpoint()
    rest = points.join(settled.select("latitude", "longitude"), ["latitude", "longitude"], "left_anti")

    # Step 2: branch and bound over coarse cells for the points left.
    size = coarse_cell
    while True:
        boxes = centres.groupBy(
            F.floor(F.col("_clat") / size).alias("_cx"), F.floor(F.col("_clon") / size).alias("_cy")
        ).agg(
            F.min("_clat").alias("y0"), F.max("_clat").alias("y1"), F.min("_clon").alias("x0"), F.max("_clon").alias("x1")
        )
        if boxes.count() <= max_coarse_cells:
            break
        size *= 2
    summary = boxes.select(F.collect_list(F.struct("_cx", "_cy", "y0", "y1", "x0", "x1"))).scalar()

    def lower(c):
        dy = F.greatest(c["y0"] - F.col("_lat"), F.lit(0.0), F.col("_lat") - c["y1"])
        dx = F.greatest(c["x0"] - F.col("_lon"), F.lit(0.0), F.col("_lon") - c["x1"])
        return F.sqrt(dy * dy + dx * dx)

    def upper(c):
        dy = F.greatest(F.abs(F.col("_lat") - c["y0"]), F.abs(F.col("_lat") - c["y1"]))
        dx = F.greatest(F.abs(F.col("_lon") - c["x0"]), F.abs(F.col("_lon") - c["x1"]))
        return F.sqrt(dy * dy + dx * dx)

    # The summary is attached as a column first: higher-order functions
    # cannot hold a subquery themselves.
    bounded = rest.withColumn("_cells", summary).withColumn("_ub", F.array_min(F.transform("_cells", upper)))
    candidates = bounded.select(
        "latitude", "longitude", "_lat", "_lon",
        F.explode(F.filter("_cells", lambda c: lower(c) <= F.col("_ub") * (1 + 1e-9) + 1e-12)).alias("_c"),
    ).select("latitude", "longitude", "_lat", "_lon", F.col("_c._cx").alias("_cx"), F.col("_c._cy").alias("_cy"))
    coarse = centres.select("*", F.floor(F.col("_clat") / size).alias("_cx"), F.floor(F.col("_clon") / size).alias("_cy"))
    far = candidates.join(coarse, ["_cx", "_cy"]).groupBy("latitude", "longitude").agg(nearest).select(
        "latitude", "longitude", F.col("_best.c").alias("lsoaCode"), F.col("_best.d").alias("distance")
    )
    return settled.unionByName(far)


# -------------------------------------------------------------- hot regions

def hot_cell_regions(street: DataFrame, min_rows: int = 50) -> DataFrame:
    """Busy 0.01-degree cells joined into connected regions per district.

    A cell is hot with at least ``min_rows`` rows; hot cells of a district that
    touch (including diagonally) form one region, identified by its smallest
    cell (row, then column).
    """
    checkpoint_root(street.sparkSession)
    cells = located_points(street).groupBy(
        "districtName", cell_index(F.col("latitude")).alias("cellRow"), cell_index(F.col("longitude")).alias("cellCol")
    ).agg(F.count(F.lit(1)).alias("count"))
    hot = cells.where(F.col("count") >= min_rows).checkpoint()
    vertices = hot.select("districtName", F.struct("cellRow", "cellCol").alias("id"))
    probes = hot.select("districtName", "cellRow", "cellCol", _block_offsets().alias("_o")).select(
        "districtName", F.struct("cellRow", "cellCol").alias("src"),
        (F.col("cellRow") + F.col("_o.dr")).alias("cellRow"), (F.col("cellCol") + F.col("_o.dc")).alias("cellCol"),
    )
    edges = probes.join(hot.select("districtName", "cellRow", "cellCol"), ["districtName", "cellRow", "cellCol"]).select(
        "districtName", "src", F.struct("cellRow", "cellCol").alias("dst")
    )
    labels = connected_components(vertices, edges, ["districtName"])
    sized = labels.withColumn("regionCells", F.count(F.lit(1)).over(Window.partitionBy("districtName", "label")))
    return hot.join(
        sized.select("districtName", F.col("id.cellRow").alias("cellRow"), F.col("id.cellCol").alias("cellCol"),
                     F.col("label.cellRow").alias("rootRow"), F.col("label.cellCol").alias("rootCol"), "regionCells"),
        ["districtName", "cellRow", "cellCol"],
    ).select("districtName", "cellRow", "cellCol", "count", "rootRow", "rootCol", "regionCells")


# ---------------------------------------------------------- density clusters

def _crowded(points: DataFrame, keys, reach: float, min_weight: int) -> DataFrame:
    """``points`` by square tiles, without the tiles too empty for a core point.

    A tile, four times ``reach`` wide, gets its own points (``_home``) and those
    within ``reach`` of it: a point comes to two tiles on average. A tile whose
    points weigh less than ``min_weight`` together is left out.
    """
    side = 4 * reach
    touched = lambda x: F.explode(F.sequence(F.floor((x - reach) / side), F.floor((x + reach) / side)))
    lat, lon = degrees(F.col("latitude")), degrees(F.col("longitude"))
    tiles = points.withColumn("_tx", touched(lat)).withColumn("_ty", touched(lon))
    weight = F.sum("weight").over(Window.partitionBy(*keys, "_tx", "_ty"))
    home = (F.floor(lat / side) == F.col("_tx")) & (F.floor(lon / side) == F.col("_ty"))
    return tiles.withColumn("_all", weight).where(F.col("_all") >= min_weight).drop("_all").withColumn("_home", home)


def _joined_as_dealt(df: DataFrame) -> DataFrame:
    """``df`` checkpointed; rows dealt out by some of a join's keys are not shuffled again by all of them."""
    conf, name = df.sparkSession.conf, "spark.sql.requireAllClusterKeysForCoPartition"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return df.checkpoint()
    finally:
        conf.set(name, before)


def hotspot_density_clusters(street: DataFrame, eps: float = 0.002, min_rows: int = 15) -> DataFrame:
    """Density-based clusters of incident points per district and month.

    Points are distinct coordinate texts weighted by their rows. A point is a
    core point when the weights of the points within ``eps`` (itself included)
    sum to ``min_rows`` or more; core points within ``eps`` of each other are
    linked, and each cluster is named by its smallest ``lat,lon`` text.
    Neighbours are found through a grid slightly coarser than ``eps``, so two
    points within ``eps`` always lie in adjacent cells. Most points lie where
    there are too few for a core point; they are set aside before that search.

    Pairs of neighbours are summed as they are found, never stored. Core points
    in one small cell, whose diagonal is just below ``eps``, are all linked, so
    clusters are found by linking such cells instead of points.
    """
    checkpoint_root(street.sparkSession)
    cell, small = eps * (1 + 1e-9), eps * (1 - 1e-9) / 2**0.5
    # Null months are a group of their own: the group key is never null.
    group = F.struct(F.col("month").isNull().alias("n"), F.coalesce(F.col("month"), F.lit("")).alias("m"))
    keys = ["districtName", "_g"]
    points = located_points(street).groupBy("districtName", group.alias("_g"), "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("weight")
    )
    crowded = (
        _crowded(points, keys, cell, min_rows)
        .withColumn("_lat", degrees(F.col("latitude"))).withColumn("_lon", degrees(F.col("longitude")))
        .withColumn("_gx", F.floor(F.col("_lat") / cell)).withColumn("_gy", F.floor(F.col("_lon") / cell))
        .withColumn("_cell", F.struct(F.floor(F.col("_lat") / small).alias("x"), F.floor(F.col("_lon") / small).alias("y")))
        .withColumn("id", F.concat_ws(",", "latitude", "longitude"))
    ).checkpoint()

    def neighbours(of: DataFrame, among: DataFrame, within, block=_BLOCK) -> DataFrame:
        """Pairs of a row of ``of`` and one of ``among`` within ``eps``, equal in ``within``:
        id and _cell of the one, _cell and weight of the other."""
        probes = of.select(
            *within, "id", "_cell", F.col("_lat").alias("_plat"), F.col("_lon").alias("_plon"),
            "_gx", "_gy", _block_offsets(block).alias("_o"),
        ).select(
            *within, "id", "_cell", "_plat", "_plon",
            (F.col("_gx") + F.col("_o.dr")).alias("_gx"), (F.col("_gy") + F.col("_o.dc")).alias("_gy"),
        )
        others = among.select(*within, "_gx", "_gy", F.col("_cell").alias("_other"), "_lat", "_lon", "weight")
        return probes.join(others, [*within, "_gx", "_gy"]).where(
            euclidean(F.col("_plat"), F.col("_plon"), F.col("_lat"), F.col("_lon")) <= F.lit(eps)
        )

    home, tile = crowded.where("_home"), [*keys, "_tx", "_ty"]
    # Dealt out by tile, a point is shuffled once and only then meets the nine cells around it.
    density = neighbours(home.repartition(*tile), crowded.repartition(*tile), tile).groupBy(*keys, "id").agg(
        F.sum("weight").alias("neighbourRows")
    )
    core = _joined_as_dealt(home.join(density, [*keys, "id"]).where(F.col("neighbourRows") >= min_rows))
    edges = neighbours(core, core, keys, _HALF_BLOCK).where(F.col("_cell") != F.col("_other")).select(
        *keys, F.col("_cell").alias("src"), F.col("_other").alias("dst")
    ).distinct()
    labels = connected_components(core.select(*keys, F.col("_cell").alias("id")).distinct(), edges, keys)
    labelled = core.join(labels.select(*keys, F.col("id").alias("_cell"), "label"), [*keys, "_cell"])
    names = labelled.groupBy(*keys, "label").agg(F.min("id").alias("clusterKey"))
    return labelled.join(names, [*keys, "label"]).select(
        "districtName", F.when(~F.col("_g.n"), F.col("_g.m")).alias("month"), "latitude", "longitude",
        "weight", "neighbourRows", "clusterKey",
    )


# ---------------------------------------------------------------- k-means

def kmeans_hotspots(street: DataFrame, k: int = 5, tolerance: float = 1e-5) -> DataFrame:
    """k centres per district that summarise where its incidents happen.

    Weighted Lloyd iterations over distinct points. Start: the centres of the
    k busiest 0.01-degree cells of each district. Each round assigns every
    point to its nearest centre with array functions and moves each centre to
    the weighted mean of its points, until none moves by more than
    ``tolerance`` degrees (about a metre). Only the per-centre sums are
    shuffled as long as the centres are small enough to broadcast.
    """
    checkpoint_root(street.sparkSession)
    lat, lon = degrees(F.col("latitude")), degrees(F.col("longitude"))
    points = (
        located_points(street)
        .where((lat >= -90) & (lat <= 90) & (lon >= -180) & (lon <= 180))
        .groupBy("districtName", "latitude", "longitude").agg(F.count(F.lit(1)).alias("w"))
        .select("districtName", degrees(F.col("latitude")).alias("y"), degrees(F.col("longitude")).alias("x"), "w")
    ).checkpoint()
    cells = points.groupBy(
        "districtName", F.floor(F.col("y") * 100).alias("cy"), F.floor(F.col("x") * 100).alias("cx")
    ).agg(F.sum("w").alias("cw"), (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("y"),
          (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("x"))
    busiest = Window.partitionBy("districtName").orderBy(F.col("cw").desc(), "cy", "cx")
    centres = cells.withColumn("centre", F.row_number().over(busiest) - 1).where(F.col("centre") < k).select(
        "districtName", "centre", "y", "x"
    )
    centres = stored(centres, "centres")

    def assign(current):
        table = current.groupBy("districtName").agg(
            F.collect_list(F.struct("centre", "y", "x")).alias("_cs")
        )
        joined = points.join(table, "districtName")
        nearest = F.array_min(F.transform(
            "_cs",
            lambda c: F.struct(
                ((c["y"] - F.col("y")) * (c["y"] - F.col("y")) + (c["x"] - F.col("x")) * (c["x"] - F.col("x"))).alias("d"),
                c["centre"].alias("centre"),
            ),
        ))
        return joined.withColumn("centre", nearest["centre"])

    while True:
        assigned = assign(centres)
        moved = assigned.groupBy("districtName", "centre").agg(
            (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("y"),
            (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("x"),
        )
        # Centres that lost all their points stay where they were.
        updated = centres.alias("o").join(moved.alias("n"), ["districtName", "centre"], "left").select(
            "districtName", "centre",
            F.coalesce(F.col("n.y"), F.col("o.y")).alias("y"), F.coalesce(F.col("n.x"), F.col("o.x")).alias("x"),
            F.greatest(F.abs(F.coalesce(F.col("n.y"), F.col("o.y")) - F.col("o.y")),
                       F.abs(F.coalesce(F.col("n.x"), F.col("o.x")) - F.col("o.x"))).alias("_shift"),
        )
        updated = stored(updated, "centres")
        shift = updated.agg(F.max("_shift")).first()[0]
        if shift is None or shift <= tolerance:
            break
        centres = updated.drop("_shift")
    summary = assign(centres).groupBy("districtName", "centre").agg(
        F.count(F.lit(1)).alias("points"), F.sum("w").alias("rows")
    )
    return centres.join(summary, ["districtName", "centre"], "left").select(
        "districtName", F.col("centre").cast("int").alias("centre"), F.col("y").alias("latitude"),
        F.col("x").alias("longitude"), F.coalesce(F.col("points"), F.lit(0).cast("long")).alias("points"),
        F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"),
    )


# ------------------------------------------------------ repeated reports

def duplicate_incident_candidates(street: DataFrame) -> DataFrame:
    """Pairs of different ids reported with the same district, month, type,
    coordinates and location.

    Rows are first reduced to one row per (attributes, id) with its row
    count, so repeated rows cost nothing; the self-join then pairs the ids of
    each attribute group once (a < b), and ``matchingRows`` multiplies their
    row counts. The output holds one row per such pair by definition.
    """
    attrs = ["districtName", "month", "crimeType", "latitude", "longitude", "location"]
    rows = street.select(
        "districtName", "month", F.col("crime_type").alias("crimeType"), "latitude", "longitude", "location",
        F.col("crime_id").alias("crimeId"),
    ).where(F.col("crimeId").isNotNull())
    for c in attrs:
        rows = rows.where(F.col(c).isNotNull())
    ids = rows.groupBy(*attrs, "crimeId").agg(F.count(F.lit(1)).alias("n"))
    a = ids.select(*attrs, F.col("crimeId").alias("crimeIdA"), F.col("n").alias("nA"))
    b = ids.select(*attrs, F.col("crimeId").alias("crimeIdB"), F.col("n").alias("nB"))
    pairs = a.join(b, attrs).where(F.col("crimeIdA") < F.col("crimeIdB"))
    return pairs.select(
        "crimeIdA", "crimeIdB", *attrs, (F.col("nA") * F.col("nB")).alias("matchingRows")
    )
