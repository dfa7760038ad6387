"""Groups of nodes that links connect, where most pairs needn't be compared to find them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.store import discard, stored
from terrace.operators.graph import link_components

# Members of a tile's largest group that the nodes outside it are compared with first.
MEMBERS = 4


def connected(links: DataFrame) -> DataFrame:
    """The components of ``links``, each round's links being a table that is deleted after the next."""
    return link_components(links, stored, discard)


def meeting(tiles: DataFrame) -> DataFrame:
    """The rows of ``tiles`` ``(tile, node, band)`` whose tile holds several nodes, with its smallest node as ``hub``.

    Similar nodes meet in many tiles.  Of tiles that hold the same nodes, one is enough.
    """
    tiles = tiles.repartition("tile")  # once, for both the groups and the join
    held = [F.min("node").alias("hub"), F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("nodes")]
    hubs = tiles.groupBy("tile").agg(*held).filter("members > 1").groupBy("hub", "members", "nodes").agg(F.min("tile").alias("tile"))
    return stored(tiles.join(hubs, "tile").select("tile", "node", "band", "hub", (F.col("members") > 2).alias("more")))


def linked_groups(
    shared: DataFrame, signs: DataFrame, similar: Callable[[DataFrame], DataFrame], possible: Callable[[Column, Column], Column]
) -> DataFrame:
    """``(node, group)`` of the nodes that links connect, where only nodes of one tile can be linked.

    ``shared`` comes from :func:`meeting`; nodes of bands that aren't neighbours can't be linked.  ``similar`` takes
    pairs ``(a, b)`` and returns the linked ones.  ``possible`` takes the column ``sign`` of two nodes, from ``signs``
    ``(node, sign)``, and is false for pairs that can't be linked; those are never stored.

    A node is first compared with the smallest node of each of its tiles.  In tiles that this leaves in several groups, what lies
    outside the largest group is compared with some members of that group, and what is still outside then with every node of another group.  A tile of like nodes
    thus costs a few comparisons per node, not one per pair, and no two groups with a link between them stay apart.
    """
    first = shared.filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    found = connected(similar(first))

    def open_tiles(rows: DataFrame) -> DataFrame:
        """Tiles that hold several groups, with the largest of them as ``main``."""
        placed = rows.join(found, "node", "left").withColumn("group", F.coalesce("group", "node"))
        parts = placed.groupBy("tile", "group").agg(F.count("*").alias("size"), F.min("band").alias("low"), F.max("band").alias("high"))
        main = parts.groupBy("tile").agg(
            F.max(F.struct("size", "group"))["group"].alias("main"), F.count("*").alias("groups"), F.min("low").alias("low"), F.max("high").alias("high"))
        return placed.join(main.filter("groups > 1").drop("groups"), "tile")

    def joined(links: DataFrame) -> DataFrame:
        return connected(found.select(F.col("node").alias("a"), F.col("group").alias("b")).unionByName(links))

    rest = stored(open_tiles(shared.filter("more").drop("more")))
    # The same members in every tile, so that a pair from many tiles is one pair.
    members = rest.filter("group = main").groupBy("tile").agg(
        F.array_distinct(F.array(*(F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(MEMBERS)))).alias("b"))
    pairs = rest.filter("group <> main").select("tile", F.col("node").alias("a")).join(members, "tile")
    found = joined(similar(pairs.select("a", F.explode("b").alias("b")).distinct()))
    before, rest = rest, stored(open_tiles(rest.drop("group", "main", "low", "high")).join(signs, "node"))
    discard(before)
    outside = rest.filter("group <> main").select(
        "tile", "main", F.col("node").alias("a"), F.col("group").alias("group_a"), F.col("sign").alias("sign_a"),
        F.explode(F.sequence(F.greatest(F.col("band") - 1, "low"), F.least(F.col("band") + 1, "high"))).alias("band"))
    others = rest.select("tile", "band", F.col("node").alias("b"), F.col("group").alias("group_b"), F.col("sign").alias("sign_b"))
    pairs = outside.join(others, ["tile", "band"]).filter("group_a <> group_b and (group_b = main or a < b)").filter(
        possible(F.col("sign_a"), F.col("sign_b")))
    groups = joined(similar(pairs.select("a", "b").distinct()))
    discard(rest)
    return groups
