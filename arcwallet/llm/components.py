"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwallet.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (its component's smallest node) for links between columns a and b.

    Every node takes the smallest label among itself and its neighbours, then the
    label of its label, until nothing changes; long chains shrink by halves.
    """
    both = written(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("label")), "labels")
    while True:
        seen = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
                .join(labels, F.col("a") == labels.node).select("node", F.least("label", "near").alias("mid"), F.col("label").alias("old")))
        seen = written(seen, "labels")
        up = seen.select(F.col("node").alias("mid"), F.col("mid").alias("top"))
        step = written(seen.join(up, "mid").select("node", F.col("top").alias("label"), (F.col("top") != F.col("old")).alias("moved")), "labels")
        labels = step.select("node", "label")
        if step.where("moved").isEmpty():
            return labels
