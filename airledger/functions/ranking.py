"""1-based positions in a total order without gathering all rows into one task.

``with_position`` with a limit uses Spark's distributed top-k (each task keeps its best
``limit`` rows) and numbers only those. Without a limit it numbers the rows of
each value of the first order column, such as a day, and adds the number of rows with earlier
values. Both are exact counts, so positions do not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FIRST = "_position_first"
_LOCAL = "_position_local"
_BEFORE = (Window.unboundedPreceding, -1)


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: Sequence[str | Column], limit: int | None = None,
                  name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` column by ``order``; only positions <= limit if given.

    ``order`` must be a total order (break ties), or positions of tied rows are arbitrary.
    Without a limit, its first entry must be a column name.
    """
    cols = _as_columns(order)
    if limit is not None:
        if limit <= 0:
            return df.withColumn(name, F.lit(None).cast("int")).limit(0)
        top = df.orderBy(*cols).limit(limit)
        # At most ``limit`` rows reach this window.
        return top.withColumn(name, F.row_number().over(Window.orderBy(*cols)))

    first = order[0]
    offsets = df.groupBy(F.col(first).alias(_FIRST)).agg(F.count(F.lit(1)).alias("_n")).select(
        _FIRST, F.coalesce(F.sum("_n").over(Window.orderBy(_FIRST).rowsBetween(*_BEFORE)), F.lit(0)).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy(first).orderBy(*cols))
    return (
        df.withColumn(_LOCAL, within)
        .join(offsets, F.col(first).eqNullSafe(F.col(_FIRST)))
        .withColumn(name, (F.col("_offset") + F.col(_LOCAL)).cast("int"))
        .drop(_FIRST, _LOCAL, "_offset")
    )
