"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.storage import checkpointed


def _contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest node that it knows.

    ``larger_only`` moves a node's larger neighbours; otherwise a node and its
    smaller neighbours are moved.  The smallest neighbour is aggregated before
    the shuffle and joined back, so a node with very many links is never
    gathered in one place.  The join is a merge: a broadcast would pass a row
    for every node through the driver.
    """
    if larger_only:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    known = both.join(smallest.hint("merge"), "a")
    if larger_only:
        moved = known.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = known.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node that it reaches.

    Links have no direction; loops and repeats do no harm, links with a null
    end are ignored.  The number of passes grows with the logarithm of the
    longest chain, not with its length.  Nodes without links are not returned.
    """
    links = links.select("a", "b").filter(F.col("a") != F.col("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = checkpointed(links)
    before, now = None, state(links)
    while before != now:
        links = checkpointed(_contract(_contract(links, larger_only=True), larger_only=False))
        before, now = now, state(links)
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionAll(links.select(F.col("b"), F.col("b"))).distinct()
