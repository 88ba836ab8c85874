"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.sources.tables import work_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every id that occurs in a link.

    The component is the smallest id that can be reached.  Links with a NULL
    end and links of an id to itself join nothing.  Each round alternates two
    rewritings of the links: hang the larger neighbours of every id on its
    smallest neighbour, then hang its smaller neighbours there too.  This ends
    after a number of rounds that grows with the logarithm of the longest
    chain, when all links point at the smallest id.  Minima combine before the
    shuffle, and the driver sees only a count and a checksum for each round.
    """
    work_root(links.sparkSession)
    known = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    edges = links.where(known).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges, seen = edges.distinct().checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("_n"))
        edges = edges.join(nearest, "lo").select("hi", F.least("lo", "_n").alias("lo")).distinct()
        nearest = edges.groupBy("hi").agg(F.min("lo").alias("_n"))
        moved = edges.join(nearest, "hi").where(F.col("lo") != F.col("_n")).select(F.col("lo").alias("hi"), F.col("_n").alias("lo"))
        edges = nearest.select("hi", F.col("_n").alias("lo")).unionByName(moved).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(roots)
