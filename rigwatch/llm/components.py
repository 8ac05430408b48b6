"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.session import checkpoint_root


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    ``links`` go from larger to smaller nodes.  With ``both_ways``, the larger neighbours of
    each node move to its smallest neighbour; otherwise its smaller neighbours and itself do.
    """
    ends = links.union(links.select("low", "high")).toDF("node", "other") if both_ways else links.toDF("node", "other")
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = ends.join(least, "node")
    if both_ways:
        moved = moved.where(F.col("other") > F.col("node")).select("other", "least")
    else:
        moved = moved.select("other", "least").union(least)
    return moved.toDF("high", "low").where(F.col("high") != F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for each linked node: the smallest node that it can reach.

    ``links`` has two columns of numbers; direction, repeats and links to oneself don't
    matter.  Nodes are re-linked to ever smaller neighbours until each hangs on its smallest
    one, a logarithmic number of rounds.  Every round is a join and an aggregation, written to
    the session's checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(name) for name in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = links.where(F.col("high") != F.col("low")).distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("high", "low") % 1000003)).first()
        if seen == state:
            return links.toDF("node", "component").union(links.select("low", "low").distinct())
        state = seen
        links = _stars(_stars(links, both_ways=True), both_ways=False).checkpoint()
