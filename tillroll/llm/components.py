"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the least node reachable from it.

    Every round takes the least label among the neighbours and then that
    label's own label, so labels settle in about as many rounds as the
    logarithm of the longest path.  Rounds are checkpointed.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        pulled = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        step = materialize(pulled.join(above, "root").select("node", "old", F.least("root", "above").alias("root")))
        labels = step.select("node", "root")
        if not step.filter("root != old").take(1):
            return labels
