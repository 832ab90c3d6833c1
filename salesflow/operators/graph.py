"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.session import stored


def _pairs(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node that is below the node itself."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to.

    ``links`` has two columns ``a`` and ``b`` of one orderable type.  Links with
    a null end and links from a node to itself are ignored; repeated ones count
    once; a node without links is not returned.

    Every round hangs each node's larger neighbours on its smallest one, then
    does the same for the smaller neighbours, until only stars are left: about
    log(n) rounds.  Each round is written to the shared folder.  A node with
    very many links costs a minimum, combined before the shuffle, and a join
    that Spark splits.
    """
    links = stored(_pairs(links.filter("a IS NOT NULL AND b IS NOT NULL")), "components")
    while True:
        # A star forest: no node is both above a link and below one.
        tops, bottoms = links.select("a").distinct(), links.select(F.col("b").alias("a")).distinct()
        several = links.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1")
        if several.select("a").unionByName(tops.join(bottoms, "a", "left_semi")).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(_pairs(large), "components")
        small = links.join(_lowest(links), "a")
        links = stored(
            _pairs(small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b")))),
            "components",
        )
