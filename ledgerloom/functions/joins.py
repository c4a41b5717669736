"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (still planned as a hash
    or sort-merge join on the keys); the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_r_{k}" for k in keys])


def with_group_values(df: DataFrame, keys: list[str], *aggs) -> DataFrame:
    """Attach per-group aggregates to every row of the group.

    The same result as an aggregate over ``Window.partitionBy(keys)``, but
    computed as a grouped aggregation (partial aggregation before the
    shuffle) joined back, so a very large group is never buffered in one
    task.  Null keys form their own group, as in a window.
    """
    return join_null_safe(df, df.groupBy(*keys).agg(*aggs), keys, "left")


def left_join_known(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``.  Rows without a key match nothing, so they stay
    out of the shuffle, where all of them would meet in one task."""
    joined = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    return joined.unionByName(left.filter(F.col(key).isNull()), allowMissingColumns=True)
