"""Jobs over the raw betting-site log: cleaning, outcomes, conversion and time profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import after_last, parse_bracketed_time
from shelfwise.operators.quantiles import exact_quantiles
from shelfwise.plans.common import table

ERROR_MARK = "#error"


def clean_log(raw: DataFrame) -> DataFrame:
    """Typed log rows: error lines dropped, user id extracted, time parsed (UTC)."""
    rows = raw.filter(F.col("user_ref") != ERROR_MARK).select(
        after_last("user_ref", "- ").alias("user_id"),
        parse_bracketed_time("time").alias("ts"),
        "stake", "win", "region",
    )
    return rows.filter(F.col("ts").isNotNull())


def clean_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw game log lines into typed rows."""
    return clean_log(table(spark, root, "game_log"))


def net_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Site-wide betting outcomes: bets, win share, mean gain and loss, median net per user."""
    bets = clean_event_log(spark, root).filter(F.col("stake") > 0).withColumn(
        "net", F.coalesce("win", F.lit(0.0)) - F.col("stake")
    )
    overall = bets.agg(
        F.count(F.lit(1)).alias("bets"),
        F.try_divide(F.count_if(F.coalesce("win", F.lit(0.0)) > 0), F.count(F.lit(1))).alias("win_share"),
        F.avg(F.when(F.col("net") > 0, F.col("net"))).alias("mean_gain"),
        F.avg(F.when(F.col("net") < 0, F.col("net"))).alias("mean_loss"),
    )
    per_user = bets.groupBy("user_id").agg(F.sum("net").alias("user_net"))
    median = exact_quantiles(per_user, [], "user_net", [0.5], ["median_user_net"])
    return _single_row(overall, median)


def _single_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side (joined on a constant key)."""
    k = F.lit(1).alias("_k")
    return left.select(k, "*").join(right.select(k, "*"), "_k").drop("_k")


def _attach_scalar_row(rows: DataFrame, scalar: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row (equi-join on a constant key)."""
    k = F.lit(1).alias("_k")
    return rows.select(k, "*").join(F.broadcast(scalar.select(k, "*")), "_k", "left").drop("_k")


def conversion_lag(spark: SparkSession, root: str) -> DataFrame:
    """For users who ever bet: visits before the first bet and time from first visit to first bet."""
    log = clean_event_log(spark, root)
    is_bet = F.col("stake") > 0
    is_visit = F.col("stake").isNull() | (F.col("stake") == 0)
    firsts = log.groupBy("user_id").agg(
        F.min(F.when(is_bet, F.col("ts"))).alias("first_bet"),
        F.min(F.when(is_visit, F.col("ts"))).alias("first_visit"),
    ).filter(F.col("first_bet").isNotNull())
    visits_before = (
        log.filter(is_visit)
        .join(firsts.select("user_id", "first_bet"), "user_id")
        .groupBy("user_id")
        .agg(F.count_if(F.col("ts") < F.col("first_bet")).alias("visits_before"))
    )
    out = firsts.join(visits_before, "user_id", "left")
    return out.select(
        "user_id", "first_visit", "first_bet",
        F.coalesce("visits_before", F.lit(0)).cast("long").alias("visits_before"),
        (F.unix_micros("first_bet") - F.unix_micros("first_visit")).cast("long").alias("_us"),
    ).select(
        "user_id", "first_visit", "first_bet", "visits_before",
        F.when(F.col("_us") >= 0, F.floor(F.col("_us") / 1_000_000)).otherwise(-F.floor(-F.col("_us") / 1_000_000))
        .cast("long").alias("lag_seconds"),
    )


def region_spread(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean stake per region, with the highest-to-lowest regional mean stake ratio."""
    log = clean_event_log(spark, root)
    per_region = log.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(F.col("stake") > 0, F.col("stake"))).alias("mean_stake"),
    )
    spread = per_region.agg(F.try_divide(F.max("mean_stake"), F.min("mean_stake")).alias("spread"))
    return _attach_scalar_row(per_region, spread)


def time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts of log rows by month, hour, weekend flag and six-hour part of day (UTC)."""
    log = clean_event_log(spark, root)
    dims = F.array(
        F.struct(F.lit("month").alias("dimension"), F.month("ts").alias("value")),
        F.struct(F.lit("hour").alias("dimension"), F.hour("ts").alias("value")),
        F.struct(F.lit("weekend").alias("dimension"),
                 F.when(F.dayofweek("ts").isin(1, 7), F.lit(1)).otherwise(F.lit(0)).alias("value")),
        F.struct(F.lit("part").alias("dimension"), F.floor(F.hour("ts") / 6).cast("int").alias("value")),
    )
    return (
        log.select(F.explode(dims).alias("d"))
        .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
