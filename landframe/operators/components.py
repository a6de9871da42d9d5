"""Connected components of a link table, by repeated joins that keep all links distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.session import reliable_checkpoint


def _stars(links: DataFrame, smaller: bool) -> DataFrame:
    """Link the smaller (or larger) neighbours of each node to the least node around it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if smaller:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    if smaller:
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    else:
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked to over any number of links (``a``, ``b``).

    Alternates two steps that pull every neighbourhood towards its least node until all nodes of a
    component point straight at it; the number of steps grows with the logarithm of its width. Each
    step is written to the shared folder. Nodes without links are not returned; nulls are ignored.
    """
    links = reliable_checkpoint(links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        links = reliable_checkpoint(_stars(_stars(links, smaller=False), smaller=True))
