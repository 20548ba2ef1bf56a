"""Connected groups of rows that are linked pair by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.session import new_run_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (the smallest node it is connected with) for every node of the links ``a``-``b``.

    Every node hangs on its smallest neighbour, which leaves a forest of trees that
    point to smaller and smaller nodes. Their roots are found by pointing each node at
    its parent's parent, so long chains take few steps. Then only the links between
    trees are left, and the trees become the nodes of the next round. Neighbours are
    aggregated, never gathered, so a node may have any number of them.
    """
    spark = links.sparkSession
    written = lambda df: store.write(df, new_run_dir(spark, "linked_groups"))
    left = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = written(left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node")))
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("parent")))
        while True:
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
            jumped = written(parents.join(above, "parent").select("node", F.col("top").alias("parent"), (F.col("top") != F.col("parent")).alias("moved")))
            parents = jumped.select("node", "parent")
            if jumped.where("moved").isEmpty():
                break
        root = lambda c: parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_root"))
        groups = written(groups.join(root("group"), "group", "left").select("node", F.coalesce("group_root", "group").alias("group")))
        joined = left.join(root("a"), "a").join(root("b"), "b").where("a_root <> b_root")
        left = written(joined.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct())
    return groups
