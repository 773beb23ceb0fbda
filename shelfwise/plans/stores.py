"""Store feature jobs: distances to rivals, neighbour counts, transit access, imputation,
cohorts for new stores, interaction features, per-hub fits, outlier fences and encodings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.geo import distance_km, rounded_km
from shelfwise.operators.quantiles import exact_quantiles
from shelfwise.operators.ranking import global_row_number
from shelfwise.operators.regression import feature_screen
from shelfwise.operators.spatial import radius_candidates
from shelfwise.operators.vocab import bounded_broadcast, vocabulary
from shelfwise.plans.common import table

ROUNDING_SLACK_KM = 0.005 + 1e-6


def store_points(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "shops").filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def rival_pairs(shops: DataFrame, rivals: DataFrame, radius_km: float) -> DataFrame:
    """(store, site, km) with rounded km within the radius, through the grid radius join."""
    left = shops.select("store_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    right = rivals.select("site_id", F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon"))
    pairs = radius_candidates(left, right, radius_km + ROUNDING_SLACK_KM, ("s_lat", "s_lon"), ("r_lat", "r_lon"))
    km = rounded_km(F.col("s_lat"), F.col("s_lon"), F.col("r_lat"), F.col("r_lon"))
    return pairs.select("store_id", "site_id", km.alias("km")).filter(F.col("km") <= radius_km)


def store_rival_distances(spark: SparkSession, root: str, radius_km: float = 3.0) -> DataFrame:
    """Every competitor site within ``radius_km`` of each store."""
    return rival_pairs(store_points(spark, root), table(spark, root, "rival_sites"), radius_km)


def own_pairs(shops: DataFrame, radius_km: float) -> DataFrame:
    left = shops.select("store_id", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    right = shops.select(F.col("store_id").alias("other_id"), F.col("latitude").alias("b_lat"),
                         F.col("longitude").alias("b_lon"))
    pairs = radius_candidates(left, right, radius_km + ROUNDING_SLACK_KM, ("a_lat", "a_lon"), ("b_lat", "b_lon"))
    km = rounded_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return pairs.filter(F.col("store_id") != F.col("other_id")).select("store_id", "other_id", km.alias("km")).filter(
        F.col("km") <= radius_km
    )


def neighbour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Own stores and competitors within 1 and 3 km of each store, and stores in its city."""
    shops = table(spark, root, "shops")
    located = store_points(spark, root)
    own = own_pairs(located, 3.0).groupBy("store_id").agg(
        F.count_if((F.col("km") > 0) & (F.col("km") <= 1)).alias("own_1km"),
        F.count_if(F.col("km") > 0).alias("own_3km"),
    )
    rivals = rival_pairs(located, table(spark, root, "rival_sites"), 3.0).groupBy("store_id").agg(
        F.count_if(F.col("km") <= 1).alias("rival_1km"), F.count(F.lit(1)).alias("rival_3km"),
    )
    city = shops.groupBy("city_id").agg(F.count(F.lit(1)).alias("city_stores"))
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    out = shops.join(own, "store_id", "left").join(rivals, "store_id", "left").join(city, "city_id", "left")
    return out.select(
        "store_id",
        *[F.when(has_point, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
          for c in ("own_1km", "own_3km", "rival_1km", "rival_3km")],
        F.col("city_stores").cast("long"),
    )


def route_access(spark: SparkSession, root: str, near_m: float = 100.0, far_m: float = 300.0) -> DataFrame:
    """Distinct transit routes with a stop within 100 and 300 metres of each store, and the city mean."""
    shops = store_points(spark, root).select("store_id", "city_id", "latitude", "longitude")
    stops = table(spark, root, "transit_stops").select(
        "store_id", "route_id", "from_name", "to_name",
        F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"),
    )
    metres = distance_km(F.col("latitude"), F.col("longitude"), F.col("t_lat"), F.col("t_lon")) * 1000.0
    near = stops.join(shops, "store_id").withColumn("m", metres)
    route = F.struct("route_id", "from_name", "to_name")
    per_store = near.filter(F.col("m") <= far_m).groupBy("store_id").agg(
        F.count_distinct(F.when(F.col("m") <= near_m, route)).alias("routes_100"),
        F.count_distinct(route).alias("routes_300"),
    )
    out = shops.join(per_store, "store_id", "left").select(
        "store_id", "city_id",
        F.coalesce("routes_100", F.lit(0)).cast("long").alias("routes_100"),
        F.coalesce("routes_300", F.lit(0)).cast("long").alias("routes_300"),
    )
    city_mean = out.filter(F.col("routes_300") > 0).groupBy("city_id").agg(F.avg("routes_300").alias("city_mean_300"))
    return out.join(city_mean, "city_id", "left").select("store_id", "routes_100", "routes_300", "city_mean_300")


def impute_by_levels(df: DataFrame, col: str, levels) -> DataFrame:
    """Replace a non-positive or null value by the half-even rounded median of positive values
    at the first level (e.g. city, then hub) that has any."""
    known = F.when(F.col(col) > 0, F.col(col))
    out = df
    fills = []
    positive = df.select(*levels, known.alias("_known"))
    for i, level in enumerate(levels):
        med = exact_quantiles(positive, [level], "_known", [0.5], ["_med"]).select(
            level, F.bround("_med", 0).alias(f"_m{i}"))
        out = out.join(med, level, "left")
        fills.append(F.col(f"_m{i}"))
    filled = F.when(F.col(col) > 0, F.col(col)).otherwise(F.coalesce(*fills))
    return out.withColumn(col, filled).drop(*[f"_m{i}" for i in range(len(levels))])


def impute_store_areas(spark: SparkSession, root: str) -> DataFrame:
    """Unknown store areas replaced by the rounded city median of known areas, else the hub median."""
    shops = table(spark, root, "shops").select("store_id", "city_id", "hub_id", "sales_area", "warehouse_area")
    out = impute_by_levels(shops, "sales_area", ["city_id", "hub_id"])
    out = impute_by_levels(out, "warehouse_area", ["city_id", "hub_id"])
    return out.select("store_id", "sales_area", "warehouse_area")


def yearly_sales(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Per store, the year's sum of general movements (nulls as 0)."""
    moves = table(spark, root, "stock_moves").filter(
        (F.col("day") >= F.lit(dt.date(year, 1, 1))) & (F.col("day") < F.lit(dt.date(year + 1, 1, 1)))
    )
    return moves.groupBy("store_id").agg(F.sum(F.coalesce("general", F.lit(0.0))).alias("y"))


def store_cohorts(spark: SparkSession, root: str, as_of=dt.date(2025, 1, 1), days: int = 60) -> DataFrame:
    """Training cohort per new store: mature same-hub stores (old) plus the store itself (new)."""
    shops = table(spark, root, "shops").select("store_id", "hub_id", "opened")
    cut = F.lit(as_of - dt.timedelta(days=days))
    targets = shops.filter(F.col("opened") > cut).select(F.col("store_id").alias("target_id"), "hub_id")
    mature = shops.filter(F.col("opened") <= cut).select("store_id", "hub_id")
    old = targets.join(mature, "hub_id").select("target_id", "store_id", "hub_id", F.lit("old").alias("status"))
    new = targets.select("target_id", F.col("target_id").alias("store_id"), "hub_id", F.lit("new").alias("status"))
    cohort = old.unionByName(new)
    y = yearly_sales(spark, root)
    return cohort.join(y, "store_id", "left").select(
        "target_id", "store_id", "hub_id", "status", F.coalesce("y", F.lit(0.0)).alias("y")
    )


CHECKED_FEATURES = ("sales_area", "warehouse_area", "supply_days", "own_3km", "rival_3km", "routes_300")


def new_store_checks(spark: SparkSession, root: str, min_cohort: int = 13) -> DataFrame:
    """Per new store and feature: the cohort's quartiles and sales, and whether the store itself is an outlier there.

    A store must lie strictly inside the 1.5 IQR fences, so equal quartiles or a missing value make it an outlier. An
    estimate may use a feature if the store is no outlier on it and the cohort has ``min_cohort`` stores with the new one."""
    features = (impute_store_areas(spark, root)
                .join(table(spark, root, "shops").select("store_id", "supply_days"), "store_id")
                .join(neighbour_counts(spark, root).select("store_id", "own_3km", "rival_3km"), "store_id")
                .join(route_access(spark, root).select("store_id", "routes_300"), "store_id", "left"))
    values = features.unpivot("store_id", [F.col(c).cast("double").alias(c) for c in CHECKED_FEATURES], "feature", "value")
    old, quartiles = F.col("status") == "old", F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)))
    checked = (store_cohorts(spark, root).join(values, "store_id").groupBy("target_id", "feature").agg(
        F.max(F.when(~old, F.col("value"))).alias("value"), F.count("value").alias("n"), quartiles[0].alias("q1"), quartiles[1].alias("q3"),
        F.count(F.lit(1)).alias("_stores"), F.count_if(old).alias("old_stores"),
        F.avg(F.when(old, F.col("y"))).alias("y_mean"), F.percentile(F.when(old, F.col("y")), 0.5).alias("y_median")))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("value") > F.col("q1") - reach) & (F.col("value") < F.col("q3") + reach)
    checked = checked.withColumn("outlier", ~F.coalesce(inside, F.lit(False)))
    return checked.select("target_id", "feature", "value", "n", "q1", "q3", "outlier",
                          (~F.col("outlier") & (F.col("_stores") >= min_cohort)).alias("usable"), "old_stores", "y_mean", "y_median")


INTERACTION_FEATURES = ("sales_area", "warehouse_area", "supply_days")


def interaction_columns(features):
    cols = []
    for f in features:
        cols.append((F.col(f) * F.col(f)).alias(f"{f}_sq"))
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            cols.append((F.col(a) * F.col(b)).alias(f"{a}_x_{b}"))
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            cols.append(F.when(F.col(b) == 0, F.lit(0.0)).otherwise(F.col(a) / F.col(b)).alias(f"{a}_div_{b}"))
    return cols


def interaction_features(spark: SparkSession, root: str, features=INTERACTION_FEATURES) -> DataFrame:
    """Squares, pair products and pair ratios (0 when dividing by 0) of numeric store features."""
    shops = table(spark, root, "shops").select("store_id", *[F.col(f).cast("double").alias(f) for f in features])
    return shops.select("store_id", *interaction_columns(list(features)))


def hub_linear_fit(spark: SparkSession, root: str, min_rows: int = 3) -> DataFrame:
    """Least-squares fit of yearly store sales on sales area, per hub."""
    shops = table(spark, root, "shops").filter(F.col("sales_area") > 0).select("store_id", "hub_id", "sales_area")
    data = shops.join(yearly_sales(spark, root), "store_id", "left").select(
        "hub_id", F.col("sales_area").alias("x"), F.coalesce("y", F.lit(0.0)).alias("y")
    )
    fit = data.groupBy("hub_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.corr("x", "y").alias("_r"),
        (F.min("x") == F.max("x")).alias("_cx"),
        (F.min("y") == F.max("y")).alias("_cy"),
    ).filter(F.col("n") >= min_rows)
    return fit.select(
        "hub_id", "n", "slope", "intercept",
        F.when(F.col("_cx") | F.col("_cy"), F.lit(None)).otherwise(F.col("_r") * F.col("_r")).alias("r2"),
    )


def iqr_fences(df: DataFrame, cols, by) -> DataFrame:
    """Per group, exact interpolated Q1 - 1.5 IQR and Q3 + 1.5 IQR of each column."""
    out = df.select(*by).distinct()
    for c in cols:
        q = exact_quantiles(df, by, c, [0.25, 0.75], ["_q1", "_q3"])
        out = out.join(q.select(*by, (F.col("_q1") - 1.5 * (F.col("_q3") - F.col("_q1"))).alias(f"_lo_{c}"),
                                (F.col("_q3") + 1.5 * (F.col("_q3") - F.col("_q1"))).alias(f"_hi_{c}")), list(by), "left")
    return out


def iqr_keep(df: DataFrame, cols, by, flag_only: bool = False) -> DataFrame:
    """Rows strictly inside the fences on every column (a null fails); or, with ``flag_only``,
    every row with ``is_outlier`` where a value on a fence counts as normal."""
    fenced = df.join(iqr_fences(df, cols, by), list(by), "left")
    if flag_only:
        outside = F.lit(False)
        for c in cols:
            outside = outside | (F.col(c) < F.col(f"_lo_{c}")) | (F.col(c) > F.col(f"_hi_{c}"))
        out = fenced.withColumn("is_outlier", F.coalesce(outside, F.lit(False)))
    else:
        inside = F.lit(True)
        for c in cols:
            inside = inside & (F.col(c) > F.col(f"_lo_{c}")) & (F.col(c) < F.col(f"_hi_{c}"))
        out = fenced.filter(F.coalesce(inside, F.lit(False)))
    return out.drop(*[f"_{s}_{c}" for c in cols for s in ("lo", "hi")])


def iqr_filter(spark: SparkSession, root: str, cols=("sales_area", "warehouse_area")) -> DataFrame:
    """Stores strictly inside the per-hub 1.5 IQR fences on sales and warehouse area."""
    shops = table(spark, root, "shops").select("store_id", "hub_id", *cols)
    return iqr_keep(shops, list(cols), ["hub_id"]).select("store_id", "hub_id", *cols)


def trim_extremes(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Per hub, drop the ``n`` stores with the lowest and highest actual-to-expected sales ratio."""
    shops = table(spark, root, "shops").filter(F.col("sales_area") > 0).select("store_id", "hub_id", "sales_area")
    data = shops.join(yearly_sales(spark, root), "store_id", "left").withColumn("actual", F.coalesce("y", F.lit(0.0)))
    hub = Window.partitionBy("hub_id")
    expected = F.col("sales_area") * F.try_divide(F.sum("actual").over(hub), F.sum("sales_area").over(hub))
    with_ratio = data.withColumn("ratio", F.try_divide(F.col("actual"), expected))
    order = hub.orderBy(F.col("ratio").asc_nulls_last(), "store_id")
    ranked = with_ratio.withColumn("_pos", F.row_number().over(order)).withColumn("_size", F.count(F.lit(1)).over(hub))
    kept = ranked.filter((F.col("_pos") > n) & (F.col("_pos") <= F.col("_size") - n))
    return kept.select("store_id", "hub_id", "ratio")


KNOWN_STORE_TYPES = ("store", "hypermarket", "pickup", "concentrator", "outlet")
KNOWN_FORMATS = ("S", "M", "L", "XL", "online")


def ordered_vocabulary(df: DataFrame, col: str, known=()) -> list:
    """Vocabulary in a preferred order: known values first as listed, then any others sorted."""
    values = vocabulary(df, col)
    return [v for v in known if v in values] + [v for v in values if v not in known]


def one_hot_columns(col: str, values) -> list:
    return [F.when(F.col(col) == v, 1).otherwise(0).cast("int").alias(f"{col}_{v}") for v in values]


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """0/1 indicator columns per store type and format."""
    shops = table(spark, root, "shops")
    types = ordered_vocabulary(shops, "store_type", KNOWN_STORE_TYPES)
    formats = ordered_vocabulary(shops, "format", KNOWN_FORMATS)
    return shops.select("store_id", *one_hot_columns("store_type", types), *one_hot_columns("format", formats))


def frequency_rank_table(df: DataFrame, col: str, width: float = 0.2, cliff: float = 11.0) -> DataFrame:
    """Encode values by the cumulative-share band of their counts, plus one step per sharp count drop.

    The count table has one row per distinct value, so its ordered window is small.
    """
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("count").over(running) / F.sum("count").over(Window.partitionBy())
    prev = F.lag("count").over(order)
    steps = counts.withColumn("_share", share).withColumn(
        "_drop", F.when(F.try_divide(prev.cast("double"), F.col("count")) > cliff, 1).otherwise(0)
    )
    base = F.round((F.col("_share") - F.col("_share") % F.lit(width)) / F.lit(width))
    drops = F.sum("_drop").over(running)
    return steps.select("value", "count", (base + drops).cast("int").alias("rank"))


def frequency_rank(spark: SparkSession, root: str, col: str = "store_type") -> DataFrame:
    """Frequency-rank encoding of the store type column."""
    return frequency_rank_table(table(spark, root, "shops"), col)


def encode_by_rank(rows: DataFrame, learned: DataFrame, col: str, out: str, is_new: str = "is_new") -> DataFrame:
    """``rows`` with the rank that ``learned`` (value, rank) gives to ``col``, null being a value like any other.

    New rows with a value that isn't learned take the greatest rank among the other new rows, or null if there is none."""
    ranks = learned.select(F.col("value").alias("_value"), F.col("rank").alias(out))
    coded = rows.join(ranks, F.col(col).eqNullSafe(F.col("_value")), "left").drop("_value")
    greatest = coded.filter(is_new).agg(F.max(out)).scalar()
    return coded.withColumn(out, F.coalesce(out, greatest))


def encode_new_stores(spark: SparkSession, root: str, opened_by=dt.date(2024, 11, 2)) -> DataFrame:
    """City, type and format of every store as frequency ranks learned on mature stores alone.

    Mature stores opened on or before ``opened_by``; new stores never change their ranks."""
    coded = (table(spark, root, "shops").filter(F.col("opened").isNotNull())
             .select("store_id", (F.col("opened") > opened_by).alias("is_new"), "city_id", "store_type", "format"))
    mature = coded.filter(~F.col("is_new"))
    for col, out in (("city_id", "city_rank"), ("store_type", "type_rank"), ("format", "format_rank")):
        coded = encode_by_rank(coded, frequency_rank_table(mature, col), col, out)
    return coded.select("store_id", "is_new", "city_rank", "type_rank", "format_rank")


def cluster_profile(spark: SparkSession, root: str, group: str = "format") -> DataFrame:
    """Size, mean yearly sales and centroid distances between store groups."""
    shops = table(spark, root, "shops")
    maxima = shops.agg(F.max("sales_area").alias("_ms"), F.max("warehouse_area").alias("_mw"))
    k = F.lit(1).alias("_k")
    scaled = shops.select(k, "*").join(F.broadcast(maxima.select(k, "*")), "_k").select(
        "store_id", group,
        F.try_divide(F.coalesce("sales_area", F.lit(0.0)), F.col("_ms")).alias("f1"),
        F.try_divide(F.coalesce("warehouse_area", F.lit(0.0)), F.col("_mw")).alias("f2"),
    )
    data = scaled.join(yearly_sales(spark, root), "store_id", "left").withColumn("y", F.coalesce("y", F.lit(0.0)))
    groups = data.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean_y"), F.avg("f1").alias("c1"), F.avg("f2").alias("c2")
    )
    other = groups.select(F.col(group).alias("other"), F.col("c1").alias("o1"), F.col("c2").alias("o2"))
    # the output is every ordered pair of group centroids; only per-group rows are paired
    pairs = groups.join(bounded_broadcast(other), F.col(group) != F.col("other"))
    return pairs.select(
        group, "other", "n", "mean_y",
        F.sqrt(F.pow(F.col("c1") - F.col("o1"), 2) + F.pow(F.col("c2") - F.col("o2"), 2)).alias("distance"),
    )


SILHOUETTE_BLOCK = 512


def point_blocks(pts: DataFrame, block_size: int) -> DataFrame:
    """(hub_id, o_city, pts): each city's points in arrays of about ``block_size``.

    A city of n points is hashed into ceil(n / block_size) arrays, so an array stays
    small however large the city or hub is.
    """
    sizes = pts.groupBy(F.col("hub_id").alias("_h"), F.col("city_id").alias("_c")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keyed = pts.join(sizes, [F.col("hub_id") == F.col("_h"), F.col("city_id").eqNullSafe(F.col("_c"))])
    sub = F.pmod(F.xxhash64("store_id", "x", "y"), F.ceil(F.col("_n") / F.lit(block_size)))
    return keyed.groupBy("hub_id", F.col("city_id").alias("o_city"), sub.alias("_sub")).agg(
        F.collect_list(F.struct(F.col("store_id").alias("id"), "x", "y")).alias("pts")
    )


def store_silhouette(spark: SparkSession, root: str, block_size: int = SILHOUETTE_BLOCK) -> DataFrame:
    """Mean Euclidean silhouette (on degrees) of the city grouping of stores within each hub.

    Plain (not squared) Euclidean silhouette has no closed form, so every store needs
    its distance to every store of its hub. Instead of emitting store pairs, each store
    meets its hub's points packed in fixed-size arrays (:func:`point_blocks`) and sums
    the distances to an array JVM-side, giving rows per (store, array) that are reduced
    by a partial aggregation to sums per (store, other city). A hub holding a large
    share of stores is a skewed join key that adaptive execution splits.
    """
    pts = store_points(spark, root).filter(F.col("hub_id").isNotNull()).select(
        "store_id", "hub_id", "city_id", F.col("latitude").alias("x"), F.col("longitude").alias("y")
    )
    blocks = point_blocks(pts, block_size)

    def step(acc, p):
        d = F.sqrt(F.pow(F.col("x") - p["x"], 2) + F.pow(F.col("y") - p["y"], 2))
        added = F.struct((acc["s"] + d).alias("s"), (acc["c"] + 1).alias("c"))
        return F.when(p["id"] != F.col("store_id"), added).otherwise(acc)

    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("c"))
    partial = pts.join(blocks, "hub_id").select(
        "hub_id", "store_id", "city_id", "o_city", F.aggregate("pts", zero, step).alias("_acc")
    )
    sums = (
        partial.groupBy("hub_id", "store_id", "city_id", "o_city")
        .agg(F.sum("_acc.s").alias("_sum"), F.sum("_acc.c").alias("_cnt"))
        .filter(F.col("_cnt") > 0)
    )
    per_point = sums.groupBy("hub_id", "store_id", "city_id").agg(
        F.max(F.when(F.col("o_city") == F.col("city_id"), F.col("_sum") / F.col("_cnt"))).alias("a"),
        F.min(F.when(F.col("o_city") != F.col("city_id"), F.col("_sum") / F.col("_cnt"))).alias("b"),
    )
    cities = pts.groupBy("hub_id").agg(F.count_distinct("city_id").alias("_cities"), F.count(F.lit(1)).alias("n"))
    s = F.when(F.col("a").isNull(), F.lit(0.0)).otherwise(
        F.try_divide(F.col("b") - F.col("a"), F.greatest(F.col("a"), F.col("b")))
    )
    found = per_point.select(
        F.col("hub_id").alias("_h"), F.col("store_id").alias("_s"), F.col("city_id").alias("_c"), "a", "b"
    )
    scored = pts.join(
        found, [F.col("hub_id") == F.col("_h"), F.col("store_id").eqNullSafe(F.col("_s")),
                F.col("city_id").eqNullSafe(F.col("_c"))], "left"
    ).select("hub_id", F.coalesce(s, F.lit(0.0)).alias("s"))
    mean = scored.groupBy("hub_id").agg(F.avg("s").alias("silhouette"))
    return cities.filter(F.col("_cities") >= 2).join(mean, "hub_id").select("hub_id", "n", "silhouette")


SCREEN_FEATURES = ("sales_area", "warehouse_area", "supply_days", "has_parking")


def store_feature_screen(spark: SparkSession, root: str, features=SCREEN_FEATURES, folds: int = 5,
                         year: int = 2024) -> DataFrame:
    """How well each single store feature explains the year's sales, by k-fold cross-validation.

    Stores are dealt to ``folds`` folds in store-id order (position mod k, positions
    from range-partitioned numbering). Per feature: the number of folds scored and
    the mean train and test R squared of a one-feature regression of yearly sales
    (stores without movements count 0); stores lacking the feature are left out.
    """
    shops = table(spark, root, "shops").select("store_id", *features)
    data = shops.join(yearly_sales(spark, root, year), "store_id", "left").withColumn("y", F.coalesce("y", F.lit(0.0)))
    numbered = global_row_number(data, [], ["store_id"], out="_pos")
    fold = F.pmod(F.col("_pos") - 1, F.lit(folds))
    return feature_screen(numbered, list(features), "y", fold)
