"""Profiling and reporting jobs over stores, catalog and weekly sales."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import profile
from shelfwise.operators.ordered import range_running_sum
from shelfwise.operators.quantiles import exact_quantiles
from shelfwise.plans.common import table
from shelfwise.session import checkpoint_dir


def profile_numeric(spark: SparkSession, root: str,
                    cols=("sales_area", "warehouse_area", "supply_days", "latitude")) -> DataFrame:
    """Exact numeric profile of store measures per division."""
    return profile.profile_numeric(table(spark, root, "shops"), cols, by=["division"])


def profile_categorical(spark: SparkSession, root: str,
                        cols=("category", "product_type", "common_label", "unit")) -> DataFrame:
    """Count, distinct count and most frequent value of catalog text columns."""
    return profile.profile_categorical(table(spark, root, "catalog"), cols)


def histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width, right-closed histogram of known store sales areas."""
    values = table(spark, root, "shops").filter(F.col("sales_area") > 0).select("sales_area")
    return profile.equal_width_histogram(values, "sales_area", bins)


SCREENING_MEASURES = ("age", "height_cm", "weight_kg", "waist_cm", "systolic", "hemoglobin", "gtp", "smoker")


def correlation_matrix(spark: SparkSession, root: str, cols=SCREENING_MEASURES) -> DataFrame:
    """Pairwise Pearson correlation of screening measures."""
    return profile.correlation_matrix(table(spark, root, "health_checks"), cols)


def group_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and mean of weekly sales per category, and whether mean equals median."""
    sales = table(spark, root, "weekly_sales").filter(F.col("y").isNotNull())
    quartiles = exact_quantiles(sales, ["category"], "y", [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    means = sales.groupBy("category").agg(F.avg("y").alias("mean"))
    stats = quartiles.join(means, "category")
    return stats.select("category", "q25", "median", "q75", "mean",
                        (F.abs(F.col("mean") - F.col("median")) < 1e-9).alias("mean_is_median"))


def price_buckets(spark: SparkSession, root: str, step: float = 50.0) -> DataFrame:
    """Ascending product ids per price bucket of width ``step``."""
    catalog = table(spark, root, "catalog")
    bucket = (F.lit(step) * F.floor(F.col("price") / step)).cast("double")
    return catalog.groupBy(bucket.alias("bucket")).agg(
        F.sort_array(F.collect_list("product_id")).alias("product_ids"), F.count(F.lit(1)).alias("n")
    )


PIVOT_CATEGORIES = ("garden hoses", "paint rollers", "tool bits")


def category_pivot(spark: SparkSession, root: str, categories=PIVOT_CATEGORIES, year: int = 2024) -> DataFrame:
    """One row per hub and week with a summed sales column per chosen category."""
    sales = table(spark, root, "weekly_sales").filter(
        F.col("ds").between(dt.date(year, 1, 1), dt.date(year, 12, 31)) & F.col("category").isin(list(categories))
    )
    wide = sales.groupBy("hub_id", "ds").pivot("category", list(categories)).agg(F.sum("y"))
    return wide.select(
        "hub_id", "ds",
        *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(c.replace(" ", "_")) for c in categories],
    )


def sales_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per series: cumulative sales, share of the series total so far, and previous-over-current ratio."""
    sales = table(spark, root, "weekly_sales").withColumn("y0", F.coalesce("y", F.lit(0.0)))
    series = Window.partitionBy("category", "hub_id")
    ordered = series.orderBy("ds")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("y0").over(running)
    total = F.sum("y0").over(series)
    prev = F.lag("y0", 1, 0.0).over(ordered)
    return sales.select(
        "ds", "category", "hub_id",
        cum.alias("cum_y"),
        F.when(total != 0, F.try_divide(cum, total)).alias("cum_share"),
        F.when(F.col("y0") != 0, F.try_divide(prev, F.col("y0"))).alias("prev_ratio"),
    )


def email_domains(spark: SparkSession, root: str) -> DataFrame:
    """Number of store contact addresses per (lower-cased) e-mail domain."""
    shops = table(spark, root, "shops").filter(F.col("contact_email").contains("@"))
    domain = F.trim(F.lower(F.substring_index("contact_email", "@", -1)))
    return shops.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("n"))


CHECKED_KEYS = (
    ("shops", ("store_id",)),
    ("catalog", ("product_id",)),
    ("layer_types", ("type_id",)),
    ("weekly_sales", ("ds", "category", "hub_id")),
)


def table_checks(spark: SparkSession, root: str, checks=CHECKED_KEYS) -> DataFrame:
    """Verdict rows: is an extract empty, and does it repeat a key."""
    parts = []
    for name, keys in checks:
        df = table(spark, root, name)
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"), F.max(complete.cast("int")).alias("ok"))
        parts.append(per_key.agg(
            F.lit(name).alias("table"),
            F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("rows"),
            F.count_if(F.col("ok") == 1).alias("distinct_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "rows", "distinct_keys", (F.col("rows") == 0).alias("empty"),
                      (F.col("rows") > F.col("distinct_keys")).alias("duplicated"))


REFERENCES = (
    *((name, "store_id", "shops", "store_id") for name in ("target_register", "capacity_register", "stock_moves", "donor_settings", "transit_stops")),
    ("donor_settings", "donor_id", "shops", "store_id"),
    ("target_register", "product_id", "catalog", "product_id"),
    ("stock_moves", "product_id", "catalog", "product_id"),
    ("target_register", "type_id", "layer_types", "type_id"),
    ("capacity_register", "type_id", "layer_types", "type_id"),
)


def orphan_keys(spark: SparkSession, root: str, references=REFERENCES) -> DataFrame:
    """Per id column of a fact table, its rows and distinct ids, and those that the dimension table lacks.

    Facts are counted per id before they meet the dimension, so a frequent id is one row in the join."""
    parts = []
    for name, column, dimension, key in references:
        ids = table(spark, root, name).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n"))
        known = table(spark, root, dimension).select(F.col(key).alias("id"), F.lit(True).alias("known")).distinct()
        missing = F.col("known").isNull()
        parts.append(ids.join(known, "id", "left").agg(
            F.lit(name).alias("table"), F.lit(column).alias("column"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("orphan_rows"), F.count("*").alias("ids"), F.count_if(missing).alias("orphan_ids")))
    return reduce(DataFrame.union, parts)


def require_checks_pass(checks: DataFrame) -> DataFrame:
    """Stop downstream work: raise when any table is empty or repeats a key."""
    failed = checks.filter(F.col("empty") | F.col("duplicated")).select("table").collect()
    if failed:
        raise RuntimeError("table checks failed: " + ", ".join(r[0] for r in failed))
    return checks


def hub_movements(spark: SparkSession, root: str, as_of=dt.date(2024, 10, 15),
                  store_types=("store", "hypermarket")) -> DataFrame:
    """Week-and-day movement totals per store and category over the trailing window.

    Weeks whose Monday lies in [as_of - 35 days, as_of - 7 days] are kept. The day
    range is derived from the week range so the filter reaches the Parquet scan.
    """
    first_week = as_of - dt.timedelta(days=35)
    last_week = as_of - dt.timedelta(days=7)
    moves = table(spark, root, "stock_moves").filter(
        (F.col("day") >= F.lit(first_week)) & (F.col("day") < F.lit(last_week + dt.timedelta(days=7)))
    )
    shops = table(spark, root, "shops").filter(F.col("store_type").isin(list(store_types))).select("store_id")
    catalog = table(spark, root, "catalog").select("product_id", "category")
    week = F.date_trunc("week", F.col("day")).cast("date")
    rows = (
        moves.join(shops, "store_id", "left_semi")
        .join(catalog, "product_id")
        .withColumn("week", week)
        .filter(F.col("week").between(F.lit(first_week), F.lit(last_week)))
    )
    return rows.groupBy("week", "day", "store_id", "category").agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in ("general", "reserve", "exposition")]
    )


def attach_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of receipts holding a base category that also hold an add-on category.

    Each receipt is reduced to its set of categories, whose few pairs are counted with
    partial aggregation. A category paired with itself counts the receipts that hold it.
    """
    lines = table(spark, root, "lineitem").select("l_orderkey", "l_partkey")
    parts = table(spark, root, "part").select(F.col("p_partkey").alias("l_partkey"), F.col("p_type").alias("category"))
    sets = lines.join(parts, "l_partkey").groupBy("l_orderkey").agg(F.collect_set("category").alias("cats"))
    bases = sets.select(F.explode("cats").alias("base"), "cats")
    pairs = bases.select("base", F.explode("cats").alias("addon")).groupBy("base", "addon").agg(F.count(F.lit(1)).alias("both"))
    receipts = F.max(F.when(F.col("base") == F.col("addon"), F.col("both"))).over(Window.partitionBy("base"))
    return (pairs.withColumn("base_receipts", receipts).filter(F.col("base") != F.col("addon"))
            .select("base", "addon", "base_receipts", "both", (F.col("both") / F.col("base_receipts")).alias("rate")))


def abc_products(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """ABC analysis: each hub's products ranked by the value moved in a year and classed by cumulative share.

    Products ahead of which less than 80 percent of the hub's value lies are class A, up to 95 percent B, the rest C.
    Values are summed as whole ten-thousandths, so that the limits are exact. Running sums go over the distinct
    values of a hub in ranges; no hub is sorted in one task."""
    day = F.col("day")
    moved = (table(spark, root, "stock_moves").filter((day >= dt.date(year, 1, 1)) & (day < dt.date(year + 1, 1, 1)))
             .join(table(spark, root, "shops").select("store_id", "hub_id"), "store_id")
             .groupBy("hub_id", "product_id").agg(F.sum("general").alias("units"))
             .join(table(spark, root, "catalog").select("product_id", "price"), "product_id"))
    valued = (moved.select("hub_id", "product_id", F.round(F.col("units") * F.col("price") * 10000).cast("long").alias("ticks"))
              .filter("ticks > 0"))
    checkpoint_dir(spark)
    valued = valued.checkpoint()  # both the limits and the result are worked out from it
    steps = valued.groupBy("hub_id", (-F.col("ticks")).alias("place")).agg(F.sum("ticks").alias("sum"), F.lit(1).cast("long").alias("one"))
    steps = range_running_sum(steps, ["hub_id"], "place", ["sum", "one"], out=["reached", "rank"], total="hub_total")
    ahead = F.col("reached") - F.col("sum")
    classed = steps.select("hub_id", (-F.col("place")).alias("ticks"), "rank", "hub_total",
                           F.when(ahead * 5 < F.col("hub_total") * 4, "A").when(ahead * 20 < F.col("hub_total") * 19, "B").otherwise("C").alias("class"))
    return valued.join(classed, ["hub_id", "ticks"]).select(
        "hub_id", "product_id", (F.col("ticks") / 10000).alias("value"), (F.col("ticks") / F.col("hub_total")).alias("share"), "rank", "class")
