"""Connected groups: inside one task by search, across the cluster by star contraction."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.frames import saved


def search_groups(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Group number of each of ``n`` items, where ``linked(i, others)`` gives those of ``others`` linked to i.

    Every item is held only against items that have no group yet, so a group of
    mutual near copies costs about one comparison per member.
    """
    group, free = np.full(n, -1, np.int64), np.arange(n)
    while len(free):
        group[free[0]], queue, free = free[0], [int(free[0])], free[1:]
        start = queue[0]
        while queue and len(free):
            found = linked(queue.pop(), free)
            if len(found):
                group[found] = start
                queue.extend(found.tolist())
                free = free[group[free] < 0]
    return group


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for edges ``a``, ``b``.

    Alternating star contraction: each round hangs the neighbours of a node on
    the smallest of them, until only stars are left. Neighbourhoods are only
    aggregated and joined, never gathered, so a node may have any number of them.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = hung.unionByName(low.withColumnRenamed("m", "b")).where("a <> b").distinct()
        edges = saved(small, "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
