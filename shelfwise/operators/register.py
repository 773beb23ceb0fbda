"""Target registers: current state, change sets and the guards around publishing them.

A register is an append-only history of values per key. Its current state is the
newest version per key, and a zero value means the key was deleted. A change set
(delta) compares a fresh snapshot with the current state and labels each key whose
value moved by more than a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.latest import latest_row

TARGET_KEYS = ("type_id", "store_id", "product_id")
TARGET_ORDER = ("period", "recorded_at", "quantity")
DEFAULT_THRESHOLD = 0.0001


def register_state(
    history: DataFrame,
    keys: Sequence[str] = TARGET_KEYS,
    value: str = "quantity",
    order: Sequence[str] = TARGET_ORDER,
    drop_zero: bool = True,
) -> DataFrame:
    """Current value per key: the newest row by ``order``; zero means deleted.

    Rows with a null value are ignored. The newest row is chosen before zeros are
    dropped, so a later zero hides the key and an older value never returns.
    """
    live = history.filter(F.col(value).isNotNull())
    state = latest_row(live, keys, order, payload=[value])
    if drop_zero:
        state = state.filter(F.col(value) != 0)
    return state


def old_and_new_state(
    history: DataFrame,
    old_before,
    new_from,
    keys: Sequence[str] = TARGET_KEYS,
    value: str = "quantity",
    order: Sequence[str] = TARGET_ORDER,
    time_col: str = "period",
) -> DataFrame:
    """Current state before ``old_before`` and a fresh snapshot from ``new_from``, in one pass.

    Both sides come from one grouping of the register, so the change set needs no
    join and the register is scanned and shuffled once. Returns the keys with
    ``old_<value>`` (null when absent or zero) and ``new_<value>`` (null when absent,
    zeros kept).
    """
    live = history.filter(F.col(value).isNotNull())
    packed = F.struct(*[F.col(c) for c in order] + ([F.col(value)] if value not in order else []))
    grouped = live.groupBy(*keys).agg(
        F.max(F.when(F.col(time_col) < F.lit(old_before), packed)).alias("_old"),
        F.max(F.when(F.col(time_col) >= F.lit(new_from), packed)).alias("_new"),
    )
    old_value = F.col(f"_old.{value}")
    return grouped.select(
        *keys,
        F.when(old_value != 0, old_value).alias(f"old_{value}"),
        F.col(f"_new.{value}").alias(f"new_{value}"),
    )


def _status(old_size: Column, new_size: Column) -> Column:
    return (
        F.when((old_size > 0) & (new_size > 0), F.lit("changed"))
        .when(old_size > 0, F.lit("zeroed"))
        .when(new_size > 0, F.lit("new"))
    )


def label_changes(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    old_present: Column | None = None,
    new_present: Column | None = None,
    null_as_zero: Sequence[str] = (),
) -> DataFrame:
    """Keep and label the keys whose measures moved by more than ``threshold``.

    ``df`` holds ``old_<m>`` and ``new_<m>`` per measure. A missing side counts as
    ``-threshold`` in the distance (so a fresh key with a tiny positive value is sent
    while one at zero is not), then as 0 in the output. With several measures the
    distance is the L1 sum and the status compares the sums of absolute values; a
    key with both sums zero is kept with a null status.
    """
    t = F.lit(float(threshold))
    if old_present is None:
        old_present = F.col(f"old_{measures[0]}").isNotNull()
    if new_present is None:
        new_present = F.col(f"new_{measures[0]}").isNotNull()

    def side(prefix: str, present: Column, m: str) -> Column:
        value = F.col(f"{prefix}_{m}")
        if m in null_as_zero:
            value = F.coalesce(value, F.lit(0.0))
        return F.when(present, value)

    distance = None
    outputs = []
    old_size = None
    new_size = None
    for m in measures:
        o = side("old", old_present, m)
        n = side("new", new_present, m)
        term = F.abs(F.coalesce(n, -t) - F.coalesce(o, -t))
        distance = term if distance is None else distance + term
        o0 = F.coalesce(o, F.lit(0.0))
        n0 = F.coalesce(n, F.lit(0.0))
        outputs += [o0.alias(f"old_{m}"), n0.alias(f"new_{m}")]
        old_size = F.abs(o0) if old_size is None else old_size + F.abs(o0)
        new_size = F.abs(n0) if new_size is None else new_size + F.abs(n0)
    return (
        df.filter(distance > t)
        .select(*keys, *outputs, _status(old_size, new_size).alias("status"))
    )


def full_outer_delta(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    null_as_zero: Sequence[str] = (),
) -> DataFrame:
    """Change set of two independently built states: full outer join on the keys."""
    o = old.select(*keys, *[F.col(m).alias(f"old_{m}") for m in measures], F.lit(True).alias("_o"))
    n = new.select(*keys, *[F.col(m).alias(f"new_{m}") for m in measures], F.lit(True).alias("_n"))
    joined = o.join(n, list(keys), "full_outer")
    return label_changes(
        joined,
        measures,
        keys,
        threshold,
        old_present=F.col("_o").isNotNull(),
        new_present=F.col("_n").isNotNull(),
        null_as_zero=null_as_zero,
    )


def target_changes(history: DataFrame, old_before, new_from, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Labelled change set of the target register between two cut dates."""
    both = old_and_new_state(history, old_before, new_from)
    return label_changes(both, ["quantity"], TARGET_KEYS, threshold)


def retract_all(state: DataFrame, keys: Sequence[str] = TARGET_KEYS, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Change set that zeroes every key whose quantity differs from 0 by more than ``threshold``."""
    live = state.filter(F.abs("quantity") > threshold)
    return live.select(*keys, F.col("quantity").alias("old_quantity"), F.lit(0.0).alias("new_quantity"), F.lit("zeroed").alias("status"))


def moved(old: Column, new: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Whether two values lie more than ``threshold`` apart. A missing one counts as ``-threshold``."""
    t = F.lit(float(threshold))
    return F.abs(F.coalesce(new, -t) - F.coalesce(old, -t)) > t


def publish_verdict(states: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    shrink_ratio: float = 20.0, shrink_min_rows: int = 100,
                    zeroing_sum: float = 2.0, zeroing_min_rows: int = 2000,
                    check_mass_changes: bool = True) -> DataFrame:
    """One row saying whether a change set may be published, and why not.

    ``states`` is the output of :func:`old_and_new_state`. All counts come from a
    single aggregation; only this one row ever reaches the Spark driver.
    """
    o, n = F.col("old_quantity"), F.col("new_quantity")
    kept = moved(o, n, threshold)
    counts = states.agg(
        F.count(o).alias("old_rows"),
        F.count(n).alias("new_rows"),
        F.count_if(kept).alias("delta_rows"),
        F.coalesce(F.sum(F.when(kept, F.coalesce(n, F.lit(0.0)))), F.lit(0.0)).alias("new_sum"),
    )
    return verdict_from_counts(counts, shrink_ratio, shrink_min_rows, zeroing_sum, zeroing_min_rows, check_mass_changes)


def verdict_from_counts(counts: DataFrame, shrink_ratio: float = 20.0, shrink_min_rows: int = 100,
                        zeroing_sum: float = 2.0, zeroing_min_rows: int = 2000,
                        check_mass_changes: bool = True) -> DataFrame:
    """Apply the refusal rules, first match wins, to a row of change-set counts."""
    old_rows, new_rows = F.col("old_rows"), F.col("new_rows")
    delta_rows, new_sum = F.col("delta_rows"), F.col("new_sum")
    reason = F.when((old_rows == 0) & (new_rows == 0), F.lit("both_empty")).when(delta_rows == 0, F.lit("empty_delta"))
    if check_mass_changes:
        shrunk = (old_rows / F.greatest(new_rows.cast("double"), F.lit(0.001)) > shrink_ratio) & (old_rows > shrink_min_rows)
        zeroing = (F.abs(new_sum) < zeroing_sum) & (delta_rows > zeroing_min_rows)
        reason = reason.when(shrunk, F.lit("shrunk")).when(zeroing, F.lit("zeroing"))
    return counts.select(
        "old_rows", "new_rows", "delta_rows", "new_sum",
        reason.isNull().alias("passed"), reason.alias("reason"),
    )


def tag_over_capacity(delta: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``over_capacity``: false only where the type registry says 0 (unknown types are true)."""
    flags = registry.select("type_id", F.col("over_capacity").alias("_cap"))
    return delta.join(flags, "type_id", "left").withColumn(
        "over_capacity", F.coalesce(F.col("_cap") != 0, F.lit(True))
    ).drop("_cap")


def route_topics(delta: DataFrame, stores: DataFrame, base: str = "targets") -> DataFrame:
    """Topic = base + the store's regional suffix. Stores without a suffix are not routed."""
    routes = stores.select("store_id", "topic_suffix").filter(F.col("topic_suffix").isNotNull())
    return delta.join(routes, "store_id", "inner").withColumn(
        "topic", F.concat(F.lit(base), F.col("topic_suffix"))
    ).drop("topic_suffix")


def bitemporal_state(
    history: DataFrame,
    as_of,
    keys: Sequence[str] = ("type_id", "store_id", "category", "unit"),
    measures: Sequence[str] = ("min_count", "max_count"),
    drop_zero_min: bool = True,
) -> DataFrame:
    """Capacity in force: the latest effective period up to ``as_of``, then its latest recording.

    Effective periods before ``as_of + 1 day`` are eligible; future periods are not.
    Ties on (period, recorded_at) go to the larger measures, nulls lowest.
    """
    eligible = history.filter(F.col("period") < F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp"))
    state = latest_row(eligible, keys, ("period", "recorded_at", *measures))
    if drop_zero_min:
        state = state.filter(F.col(measures[0]) != 0)
    return state
