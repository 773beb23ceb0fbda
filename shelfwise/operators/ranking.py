"""Row numbering within large groups without funnelling a group through one task.

``row_number()`` over ``Window.partitionBy(group)`` sends each group to a single
task; with two classes that is the whole table in two tasks. Here the numbering is a
running count over range-partitioned rows (see :mod:`shelfwise.operators.ordered`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordered import range_running_sum


def global_row_number(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group by ``order``
    (which must be unique within a group), and ``<out>_count`` = group size."""
    order = list(order)
    single = len(order) == 1
    key = order[0] if single else "_order"
    src = df if single else df.withColumn("_order", F.struct(*order))
    numbered = range_running_sum(src.withColumn("_one", F.lit(1).cast("long")), list(by), key, "_one", out=out,
                                 partitions=partitions, total=f"{out}_count")
    return numbered.drop("_one", *([] if single else ["_order"]))
