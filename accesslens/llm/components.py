"""Connected components of a graph of links between numbered items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every end of the links ``a``-``b``.

    Every round takes the smallest label among the neighbours and then the
    label of that label, so chains shorten by half or more.  Rounds are cut
    off by reliable checkpoints.
    """
    shared_dir(links.sparkSession)
    both = links.select(F.col("a").alias("id"), F.col("b").alias("near")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("near"))).distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least(F.min("near"), F.first("id")).alias("component")).checkpoint()
    while True:
        known = labels.withColumnRenamed("id", "near").withColumnRenamed("component", "near_component")
        offered = both.join(known, "near").groupBy("id").agg(F.min("near_component").alias("offered"))
        nearer = labels.join(offered, "id").select("id", F.col("component").alias("old"), F.least("component", "offered").alias("near"))
        moved = nearer.join(known, "near").select(
            "id", F.least("near", "near_component").alias("component"), (F.least("near", "near_component") < F.col("old")).alias("moved")
        ).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
