"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwallet.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its group's smallest node) for links between columns ``a`` and ``b``.

    Links are re-hung until every node hangs on the smallest of its group: first
    all larger neighbours of a node move to its smallest neighbour, then each
    node keeps one link and ties its other smaller neighbours together.  Both
    steps only need the smallest neighbour of each node, an aggregate, so no
    group ever meets in one task, and a chain of any length shrinks by more
    than half in each round.  Nodes without links to others are left out.
    """
    checkpoint_root(links.sparkSession)

    def hung(rows: DataFrame) -> DataFrame:
        """Distinct links, the larger node in ``a``."""
        return rows.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def least(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a").agg(F.min("b").alias("m"))

    now = hung(links).checkpoint()
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = both.join(least(both), "a").where("b > a")
        moved = hung(moved.select(F.col("b").alias("a"), F.least("a", "m").alias("b"))).checkpoint()
        tied = moved.join(least(moved), "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        new = hung(tied.select("l.*")).checkpoint()
        left = new.join(now, ["a", "b"], "left_anti")
        if left.isEmpty() and new.count() == now.count():
            return new.select(F.col("a").alias("node"), F.col("b").alias("group")).unionAll(
                new.select("b", F.col("b").alias("group")).distinct())
        now = new
