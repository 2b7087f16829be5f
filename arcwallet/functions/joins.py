"""Join helpers: bounded broadcasts and first-row-per-key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped to every task; above it the
# join is left to the planner (sort-merge, or a broadcast chosen by AQE).
BROADCAST_MAX_ROWS = 200_000


def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check runs ``limit(max_rows + 1).count()``, which stops reading as
    soon as the bound is exceeded.  Tables above the bound are returned
    unchanged so the planner picks a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lowest_id_per_key(df: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """One row per non-null ``key``: the row with the lowest ``id_col``.

    Implemented as ``min`` over a struct led by ``id_col`` (ties broken by the
    other columns, so the choice is deterministic even for repeated ids): a
    hash aggregate with map-side partial aggregation, so a popular key costs
    one partial row per task rather than a window sorted in a single task.
    """
    others = [c for c in df.columns if c not in (key, id_col)]
    packed = F.struct(F.col(id_col).alias(id_col), *[F.col(c) for c in others])
    return (df.filter(F.col(key).isNotNull() & F.col(id_col).isNotNull())
            .groupBy(key)
            .agg(F.min(packed).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in [id_col] + others]))


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order_cols``.

    Ties on ``order_cols`` are broken by the remaining columns, so the result
    does not depend on task order.
    """
    others = [c for c in df.columns if c != key and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + others])
    return (df.groupBy(key)
            .agg(F.max(packed).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in order_cols + others]))
