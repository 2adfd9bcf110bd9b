"""Connected components of a link table, by contracting it until no link is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every end of ``links(a, b)``; the component is named by its smallest id.

    In each round every node takes the name of its first neighbour, or keeps its
    own when that comes first, and links inside a name disappear.  Neighbours are
    ordered by id, which folds stars in a round or two, and in every fourth round by
    a hash, which shortens long chains by a constant factor.
    """
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("name", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        def first(node, turn=turn):
            return F.struct((F.xxhash64(node, F.lit(turn)) if turn % 4 == 3 else F.lit(0)).cast("bigint").alias("h"), F.col(node).alias("id"))

        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        parents = stored(
            both.groupBy("node").agg(F.min(first("other")).alias("m")).select("node", F.least("m", first("node"))["id"].alias("parent")), "parents"
        )
        labels = stored(
            labels.join(parents, F.col("name") == F.col("node"), "left").select("id", F.coalesce("parent", "name").alias("name")), "names"
        )
        a, b = (parents.select(F.col("node").alias(x), F.col("parent").alias(f"{x}_parent")) for x in "ab")
        named = edges.join(a, "a").join(b, "b").where("a_parent <> b_parent")
        edges = stored(named.select(F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b")).distinct(), "links")
        turn += 1
    smallest = labels.groupBy("name").agg(F.min("id").alias("component_id"))
    return labels.join(smallest, "name").select("id", "component_id")
