"""Connected components, with DataFrames and in few rounds.

:func:`link_components` takes a table of links.  Its rounds alternate two steps.  In the first, every node hands its
larger neighbours to its smallest neighbour; in the second it hands over the
smaller ones.  Chains shrink by a constant factor each round, so the number of rounds grows
with the logarithm of the longest chain, and the table never grows.  In the
end every node is linked to the smallest node of its component.

:func:`connected_components` connects records that share a key value.  They are never paired with each other: each is linked to
the smallest record that has the value, so a value shared by a third of
all records costs one link per record, not a quadratic number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step over ``(a, b)`` with ``a > b``."""
    u, v = F.col("u"), F.col("v")
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    if larger:
        moved = both.filter(v > u).join(least, "u").select(v.alias("a"), F.col("m").alias("b"))
    else:
        moved = both.join(least, "u").select(v.alias("a"), F.col("m").alias("b")).unionByName(
            least.select(u.alias("a"), F.col("m").alias("b"))
        )
    return moved.filter("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """True when every larger end has one link, and none of them is a smaller end too."""
    ends = [F.struct(F.col(end).alias("node"), F.lit(end == "a").alias("larger")) for end in "ab"]
    nodes = links.select(F.inline(F.array(*ends))).groupBy("node").agg(F.count_if("larger").alias("links"), F.count("*").alias("all"))
    return nodes.filter("links > 0 and all > 1").isEmpty()


def link_components(
    links: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize, drop: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """``(node, group)`` for every node of ``links`` ``(a, b)``; ``group`` is the component's smallest node.

    Links may repeat, point either way or lead from a node to itself; those
    with a NULL end are ignored.  An empty table gives an empty table.  ``keep`` stores the links of a round
    and returns them, and ``drop`` deletes them once the next round is stored.
    """
    a, b = F.col("a"), F.col("b")
    current = keep(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    while not _settled(current):
        last, current = current, keep(_star(_star(current, larger=True), larger=False))
        if drop:
            drop(last)
    roots = current.select(b.alias("node"), b.alias("group")).distinct()
    return current.select(a.alias("node"), b.alias("group")).unionByName(roots)


def connected_components(df: DataFrame, node: str, links: Sequence[str]) -> DataFrame:
    """``(node, component, component_size)`` where ``component`` is the smallest node id in it.

    ``df`` holds one row per node (``node`` unique and not NULL) and the link
    columns; a NULL link value links nothing.
    """
    nodes = materialize(df.select(F.col(node).alias("__node"), *links))

    def to_smallest(column: str) -> DataFrame:
        known = nodes.filter(F.col(column).isNotNull()).select("__node", F.col(column).alias("__value"))
        smallest = known.groupBy("__value").agg(F.min("__node").alias("b"), F.count("*").alias("n")).filter("n > 1")
        return known.join(smallest, "__value").select(F.col("__node").alias("a"), "b")

    found = link_components(reduce(DataFrame.unionByName, map(to_smallest, links)))
    labels = materialize(nodes.select("__node").join(found.withColumnRenamed("node", "__node"), "__node", "left").select(
        "__node", F.coalesce("group", "__node").alias("__label")))
    sizes = labels.groupBy("__label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "__label").select(
        F.col("__node").alias(node), F.col("__label").alias("component"), "component_size"
    )
