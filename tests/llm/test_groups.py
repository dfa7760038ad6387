"""Tiles in which similar nodes meet."""

from terrace.llm.groups import linked_groups, meeting


def test_tiles_with_the_same_nodes_are_kept_once(spark):
    held = {1: [5, 7], 2: [5, 7], 3: [5, 7, 9], 4: [7, 9], 5: [9], 6: [7, 5]}
    rows = [(tile, node, 0) for tile, nodes in held.items() for node in nodes]
    met = meeting(spark.createDataFrame(rows, "tile long, node long, band int")).collect()
    assert sorted((r["tile"], r["node"], r["hub"], r["more"]) for r in met) == [
        (1, 5, 5, False), (1, 7, 5, False), (3, 5, 5, True), (3, 7, 5, True), (3, 9, 5, True), (4, 7, 7, False), (4, 9, 7, False)]


def test_nodes_of_neighbouring_bands_are_linked(spark):
    """The links lead neither to a tile's smallest node nor to its largest group."""
    rows = [(1, node, node // 10) for node in range(10, 50)]
    tiles = spark.createDataFrame(rows, "tile long, node long, band int")
    links = spark.createDataFrame([(19, 28), (28, 19), (39, 48), (48, 39)], "a long, b long")
    signs = tiles.selectExpr("node", "node as sign")
    found = linked_groups(meeting(tiles), signs, lambda pairs: pairs.join(links, ["a", "b"], "left_semi"), lambda a, b: a != b)
    assert {r["node"]: r["group"] for r in found.collect()} == {19: 19, 28: 19, 39: 39, 48: 39}
