"""Column expressions over strings, arrays, maps and stored JSON.

Everything here is a Catalyst expression (higher-order functions included), so it
runs inside the JVM and inside whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _string_op(op: str, src: str, *args) -> Column:
    c = F.col(src)
    ops = {
        "lower": lambda: F.lower(c),
        "upper": lambda: F.upper(c),
        "trim": lambda: F.trim(c),
        "replace": lambda: F.replace(c, F.lit(args[0]), F.lit(args[1])),
        "regex_replace": lambda: F.regexp_replace(c, args[0], args[1]),
        "length": lambda: F.length(c),
        "startswith": lambda: c.startswith(args[0]),
        "endswith": lambda: c.endswith(args[0]),
        "slice": lambda: F.substring(c, args[0], args[1]),
        "concat": lambda: F.concat_ws(args[0] if args else "", c, *[F.col(a) for a in args[1:]]),
        "contains": lambda: F.coalesce(c.contains(args[0]), F.lit(False)),
    }
    return ops[op]()


def clean_strings(df: DataFrame, spec: Mapping[str, tuple]) -> DataFrame:
    """Add or replace string columns from ``{out: (op, source, *args)}``.

    Operations: lower, upper, trim, replace (literal), regex_replace, length,
    startswith, endswith, slice (1-based start, length), concat (separator, more
    columns; nulls are skipped) and contains (null counts as not containing).
    """
    return df.withColumns({out: _string_op(*rule) for out, rule in spec.items()})


def array_ops(df: DataFrame, col: str, keep=None, apply=None) -> DataFrame:
    """Summaries of a numeric array column.

    Adds ``<col>_distinct`` (first occurrences, order kept), ``<col>_sorted``,
    ``<col>_sum`` (0 for an empty array), ``<col>_min`` and ``<col>_max``; with
    ``keep`` (element -> Column predicate) ``<col>_kept``; with ``apply``
    (element -> Column) ``<col>_mapped``.
    """
    c = F.col(col)
    out = {
        f"{col}_distinct": F.array_distinct(c),
        f"{col}_sorted": F.array_sort(c),
        f"{col}_sum": F.aggregate(c, F.lit(0).cast("double"), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0))),
        f"{col}_min": F.array_min(c),
        f"{col}_max": F.array_max(c),
    }
    if keep is not None:
        out[f"{col}_kept"] = F.filter(c, keep)
    if apply is not None:
        out[f"{col}_mapped"] = F.transform(c, apply)
    return df.withColumns(out)


def map_least_ratio(values: str, nominal: str) -> Column:
    """Least numeric value of a map column divided by a nominal column (null when either is missing)."""
    return F.try_divide(F.array_min(F.map_values(F.col(values))).cast("double"), F.col(nominal).cast("double"))


def map_nested_sum(values: str) -> Column:
    """Sum over a map whose values are numeric arrays: all elements of all values."""
    flat = F.flatten(F.map_values(F.col(values)))
    return F.aggregate(flat, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))


def map_lookup(values: str, key) -> Column:
    """Value under ``key``, null when the key is absent."""
    return F.try_element_at(F.col(values), F.lit(key))


def first_with_field(items: str, field: str, value, wanted: str) -> Column:
    """From an array of structs, the ``wanted`` field of the first element whose ``field`` equals ``value``."""
    hits = F.filter(F.col(items), lambda x: x[field] == F.lit(value))
    return F.try_element_at(hits, F.lit(1))[wanted]


POST_SCHEMA = (
    "struct<response: struct<count: bigint, items: array<struct<"
    "likes: struct<count: bigint>, comments: struct<count: bigint>, reposts: struct<count: bigint>>>>>"
)


def json_engagement(df: DataFrame, col: str, posts: int = 10, out: str = "engagement") -> DataFrame:
    """Engagement index of a stored wall-posts response: the sum of likes, comments and
    reposts over the first ``posts`` posts, divided by the account's total post count."""
    parsed = F.from_json(F.col(col), POST_SCHEMA)
    items = F.slice(parsed["response"]["items"], 1, posts)

    def add(acc, p):
        return acc + F.coalesce(p["likes"]["count"], F.lit(0)) + F.coalesce(p["comments"]["count"], F.lit(0)) + F.coalesce(
            p["reposts"]["count"], F.lit(0)
        )

    total = F.aggregate(items, F.lit(0).cast("long"), add)
    return df.withColumn(out, F.try_divide(total.cast("double"), parsed["response"]["count"].cast("double")))


def code_share(df: DataFrame, col: str, code, known: Sequence) -> DataFrame:
    """Share of rows carrying ``code`` among rows with any known code, as one row."""
    c = F.col(col)
    return df.agg(
        F.try_divide(F.count_if(c == F.lit(code)).cast("double"), F.count_if(c.isin(list(known))).cast("double")).alias(
            "share"
        )
    )
