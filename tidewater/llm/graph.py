"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_context_checkpoint

# Links of one node that a task takes from a shuffle. Nodes with more are joined where their links
# lie; there are at most two for every so many links.
HOT_LINKS = 4_000_000


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component), the component being its smallest node.

    `edges` has two bigint columns; loops, repeated edges, both directions and nulls are allowed,
    and null ends are ignored. Nodes without an edge to another node are not returned.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest node it knows, then its smaller ones. The number of rounds grows with the logarithm
    of the longest path. A round's edges are checkpointed, so a lost executor costs one round. The
    links of a node that very many others link to are spread over many tasks.
    """
    ensure_context_checkpoint(edges.sparkSession)
    links = (
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low")))
        .distinct()
        .checkpoint()
    )
    before, now = None, _summary(links)
    while now != before:
        links = _small_star(_large_star(links, now[0]), now[0]).checkpoint()
        before, now = now, _summary(links)
    low = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(low)


def _summary(links: DataFrame) -> tuple:
    """The number of links, and a sum that tells whether they have changed."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _with_least(rows: DataFrame, smallest: DataFrame, node: str, links: int) -> DataFrame:
    """Join each row with its node's `least`; `smallest` has node, least and n, the node's rows."""
    found = smallest.select(node, "least")
    hot = [] if links <= HOT_LINKS else smallest.where(F.col("n") > HOT_LINKS).select(node, "least").collect()
    if not hot:
        return rows.join(found, node)
    known = F.broadcast(rows.sparkSession.createDataFrame(hot, f"{node} long, least long"))
    others = rows.join(known, node, "left_anti").join(found, node)
    return rows.join(known, node).unionByName(others)


def _large_star(links: DataFrame, count: int) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n"))
    return (
        _with_least(both.where("other > node"), smallest, "node", count)
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame, count: int) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n"))
    moved = _with_least(links, smallest, "high", count).where("low > least")
    moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()
