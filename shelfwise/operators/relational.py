"""General table operators used by the planning jobs: column cleanup, rule filters,
labels, fills, statistics filters, ranking, sampling, set operations and joins.

Each is a DataFrame-to-DataFrame function built from Catalyst expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    """Lower case; spaces and brackets become underscores."""
    return re.sub(r"[\s()\[\]{}]+", "_", name.strip().lower()).strip("_")


def normalize_columns(df: DataFrame, keep: Sequence[str] | None = None, rename: Mapping[str, str] | None = None,
                      round_to: int | None = None) -> DataFrame:
    """Select, rename and normalise column names; optionally round double columns."""
    out = df.select(*(keep or df.columns))
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    out = out.toDF(*[normalize_name(c) for c in out.columns])
    if round_to is not None:
        doubles = [f.name for f in out.schema.fields if f.dataType.typeName() in ("double", "float")]
        out = out.withColumns({c: F.round(c, round_to) for c in doubles})
    return out


def rule(col: str, op: str, value) -> Column:
    c = F.col(col)
    ops = {
        "==": lambda: c == value, "!=": lambda: c != value, "<": lambda: c < value, "<=": lambda: c <= value,
        ">": lambda: c > value, ">=": lambda: c >= value, "in": lambda: c.isin(list(value)),
        "between": lambda: c.between(value[0], value[1]),
    }
    return ops[op]()


def apply_filters(df: DataFrame, rules: Sequence[tuple]) -> DataFrame:
    """Keep rows meeting every (column, op, value) rule: comparisons, ``in`` lists, ``between`` ranges."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & rule(*r)
    return df.filter(cond)


def case_label(df: DataFrame, out: str, cases: Sequence[tuple[Column, object]], default=None) -> DataFrame:
    """``out`` = the value of the first matching condition, else ``default``."""
    expr = None
    for cond, value in cases:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return df.withColumn(out, expr.otherwise(F.lit(default)))


def fill_missing(df: DataFrame, flags: Sequence[str] = (), constants: Mapping[str, object] | None = None,
                 siblings: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``has_<col>`` presence flags, fill constants, and fill columns from a sibling column."""
    out = df.withColumns({f"has_{c}": F.col(c).isNotNull().cast("int") for c in flags})
    for c, src in (siblings or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(src)))
    if constants:
        out = out.fillna(dict(constants))
    return out


def drop_null_columns(df: DataFrame, how: str = "all") -> DataFrame:
    """Drop columns with all (``how='all'``) or any (``'any'``) values null, found in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    rows = counts["_rows"]
    if how == "all":
        keep = [c for c in df.columns if counts[c] > 0]
    else:
        keep = [c for c in df.columns if counts[c] == rows]
    return df.select(*keep)


def filter_by_stat(df: DataFrame, col: str, stat: str, factor: float = 1.0) -> DataFrame:
    """Rows above ``factor`` x the column mean (``mean``) or max (``max_share``), or rows at
    its ``min`` or ``max`` (ties kept). The statistic is one scalar aggregate."""
    aggs = {"mean": F.avg, "max_share": F.max, "min": F.min, "max": F.max}
    if stat not in aggs:
        raise ValueError(f"unknown statistic {stat}")
    value = df.agg(aggs[stat](col)).first()[0]
    if value is None:
        return df.limit(0)
    if stat in ("min", "max"):
        return df.filter(F.col(col) == F.lit(value))
    return df.filter(F.col(col) > F.lit(factor * value))


def top_k(df: DataFrame, order: Sequence[Column], k: int, offset: int = 0) -> DataFrame:
    """Mixed-direction sort, then rows ``offset`` to ``offset + k``."""
    return df.orderBy(*order).offset(offset).limit(k)


def stride_sample(df: DataFrame, by: Sequence[str], order: Sequence[str], step: int, start: int = 1) -> DataFrame:
    """Every ``step``-th row per group in ``order`` (1-based positions start, start + step, ...).

    ``order`` must be unique within a group; positions come from range-partitioned
    numbering, so a large group spans many tasks.
    """
    from shelfwise.operators.ranking import global_row_number

    numbered = global_row_number(df, by, order, out="_pos")
    return numbered.filter(F.pmod(F.col("_pos") - start, F.lit(step)) == 0).drop("_pos", "_pos_count")


def hashed_order(cols: Sequence[str], seed: int = 0) -> Column:
    """A repeatable shuffled order: hash of the key columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def union_tables(dfs: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out.distinct() if distinct else out


def intersect_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    return a.select(*keys).intersect(b.select(*keys))


def except_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    return a.select(*keys).subtract(b.select(*keys))


def join_left_default(a: DataFrame, b: DataFrame, on: Sequence[str], defaults: Mapping[str, object]) -> DataFrame:
    """Left join, then default the columns the right side left unmatched."""
    joined = a.join(b, list(on), "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def join_theta_count(a: DataFrame, b: DataFrame, on: Sequence[str], cond: Column, count_col: str,
                     out: str = "matches") -> DataFrame:
    """Equi-join with an extra inequality, then count distinct matching ``count_col`` per left row."""
    left = a.withColumn("_row", F.monotonically_increasing_id())
    matched = left.join(b, list(on), "left").filter(cond | F.col(count_col).isNull())
    counts = matched.groupBy("_row").agg(F.count_distinct(count_col).alias(out))
    return left.join(counts, "_row", "left").withColumn(out, F.coalesce(F.col(out), F.lit(0))).drop("_row")


def join_parent(dim: DataFrame, id_col: str, parent_col: str, attr: str, value) -> DataFrame:
    """Rows of a self-referencing dimension whose parent has ``attr == value``."""
    parents = dim.filter(F.col(attr) == value).select(F.col(id_col).alias("_parent"))
    return dim.join(parents, dim[parent_col] == parents["_parent"], "left_semi")


def value_counts(df: DataFrame, cols: Sequence[str], normalize: bool = False) -> DataFrame:
    """Counts (or shares) of each value combination.

    The share divides by the row total, read back as one scalar, so the counts
    table is never gathered into a single partition.
    """
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
    if not normalize:
        return counts
    total = df.count()
    return counts.withColumn("share", F.try_divide(F.col("count").cast("double"), F.lit(float(total))))


def distinct_counts(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(*[F.count_distinct(c).alias(f"distinct_{c}") for c in cols])


def group_transform(df: DataFrame, by: Sequence[str], col: str, aggs: Sequence[str] = ("sum",)) -> DataFrame:
    """Attach group aggregates (sum, min, max, median, share) of ``col`` to each row.

    The aggregates are computed once per group (partially, before the shuffle; the
    median by the range-partitioned exact quantile) and joined back on the group
    key, so a large group is never sorted or held by one task.
    """
    from shelfwise.operators.ordered import null_safe_join
    from shelfwise.operators.quantiles import exact_quantiles

    simple = {"sum": F.sum(col), "min": F.min(col), "max": F.max(col)}
    wanted = [a for a in ("sum", "min", "max") if a in aggs or (a == "sum" and "share" in aggs)]
    tables = [df.groupBy(*by).agg(*[simple[a].alias(f"_{a}") for a in wanted])] if wanted else []
    if "median" in aggs:
        tables.append(exact_quantiles(df, by, col, [0.5], names=["_median"]))
    joined = df
    for t in tables:
        if by:
            joined = null_safe_join(joined, t, by)
        else:
            joined = joined.withColumns({k: F.lit(v) for k, v in t.first().asDict().items()})
    out = {f"{col}_{a}": F.col(f"_{a}") for a in aggs if a != "share"}
    if "share" in aggs:
        out[f"{col}_share"] = F.try_divide(F.col(col), F.col("_sum"))
    helpers = [f"_{a}" for a in wanted] + (["_median"] if "median" in aggs else [])
    return joined.withColumns(out).drop(*helpers)


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str], col: str) -> DataFrame:
    """Cumulative sum, share of the group total, and cumulative product (via logs, sign-aware)."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(col).over(Window.partitionBy(*by))
    negatives = F.sum(F.when(F.col(col) < 0, 1).otherwise(0)).over(w)
    zeros = F.sum(F.when(F.col(col) == 0, 1).otherwise(0)).over(w)
    magnitude = F.exp(F.sum(F.log(F.abs(F.when(F.col(col) != 0, F.col(col))))).over(w))
    sign = F.when(F.pmod(negatives, F.lit(2)) == 1, -1.0).otherwise(1.0)
    product = F.when(zeros > 0, F.lit(0.0)).otherwise(sign * magnitude)
    return df.withColumns({
        f"{col}_cum": F.sum(col).over(w),
        f"{col}_cum_share": F.try_divide(F.sum(col).over(w), total),
        f"{col}_cum_product": product,
    })


def lag_ratio(df: DataFrame, by: Sequence[str], order: Sequence[str], col: str) -> DataFrame:
    """Previous value (0 for the first row) over the current one; null when the current is 0."""
    prev = F.lag(col, 1, 0).over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(f"{col}_lag_ratio", F.when(F.col(col) != 0, F.try_divide(prev, F.col(col))))


def rank_in_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Dense rank within each group over a multi-column order."""
    return df.withColumn(out, F.dense_rank().over(Window.partitionBy(*by).orderBy(*order)))
