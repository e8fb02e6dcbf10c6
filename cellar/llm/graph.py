"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the two-column ``edges``; a component's name is its smallest node.

    Each round hangs the neighbours of every node on its smallest neighbour,
    first the larger ones, then the smaller ones, until only stars around the
    smallest nodes are left.  Rounds grow with the logarithm of the longest
    chain.  Minima are taken by partial aggregation, so a node may have any
    number of neighbours.
    """
    a, b = edges.columns
    links = saved(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    print_of = [F.count("*"), F.bit_xor(F.xxhash64("high", "low"))]
    last, now = None, links.agg(*print_of).first()
    while now != last:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.first("high")).alias("least"))
        larger = links.join(least, links["low"] == least["node"]).select("high", F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = saved(smaller.unionByName(least.withColumnRenamed("least", "low")).distinct())
        last, now = now, links.agg(*print_of).first()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
