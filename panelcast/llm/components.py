"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import settled


def component_ids(links: DataFrame) -> DataFrame:
    """(node, component): the least node reachable from each node of the undirected ``links`` (a, b).

    Each round hangs every node's larger neighbours on the least node around it, and then its
    smaller ones, until only stars remain. Nodes without a link to another node have no row.
    """
    stars = settled(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                    .distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select("node", F.col("low").alias("component"))
        before = now
        around = stars.union(stars.select("low", "node")).toDF("node", "near")
        least = around.groupBy("node").agg(F.min("near").alias("least"))
        larger = (around.where("near > node").join(least, "node")
                  .select(F.col("near").alias("node"), F.least("node", "least").alias("low")).distinct())
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node")
        stars = settled(
            smaller.where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(least.select("node", F.col("least").alias("low"))).distinct())
