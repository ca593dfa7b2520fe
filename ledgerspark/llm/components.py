"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stage


def all_stars(links: DataFrame) -> bool:
    """True if every node is either the smallest of its component or linked with that one alone."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down")).union(links.select("b", F.lit(0)))
    seen = ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least"))
    return seen.where((F.col("down") > 1) | ((F.col("down") > 0) & (F.col("least") == 0))).isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b): the smallest node it can reach.

    Alternates two steps until only stars are left: every node first ties its
    larger neighbours, then its smaller ones, to the smallest it knows.  Each
    round is two joins of the edge table, and long chains shrink by half or more.
    """
    links = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not all_stars(links):
        least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        larger = links.join(least, "b", "left").select("a", F.coalesce("m", "b").alias("b"))
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(down, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stage(tied.union(down).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
