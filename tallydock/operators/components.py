"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is logarithmic in the component size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import join_lookup
from tallydock.workspace import materialize


def group_connected_members(
    pairs: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group members that are transitively connected by shared links.

    Returns one row per member: ``leader`` is the smallest member of its component, and ``members`` and
    ``links`` count the component's distinct members and links. Pairs containing a null are ignored.
    """
    pairs = materialize(
        pairs.selectExpr(f"{member_col} AS node", f"{link_col} AS link")
        .dropna()
        .distinct(),
        "pairs",
    )
    min_node_by_link = pairs.groupBy("link").agg(F.min("node").alias("parent"))
    # Connecting each member to a link's smallest member gives the same components as connecting all pairs.
    # A self-loop counts the links whose smallest member is that node, so each link is counted exactly once.
    edges = materialize(
        join_lookup(pairs, min_node_by_link, ["link"], "inner")
        .groupBy("node", "parent")
        .count(),
        "ties",
    )

    stars = contract_to_stars(edges.where("node != parent").drop("count"))
    labeled_nodes = materialize(
        edges.groupBy("node")
        .agg(F.expr("sum(if(node = parent, count, 0)) AS anchored"))
        .join(stars, "node", "left")
        .selectExpr("node", "coalesce(parent, node) AS leader", "anchored"),
        "labelled",
    )
    component_sizes = labeled_nodes.groupBy("leader").agg(
        F.count("*").alias("members"), F.sum("anchored").alias("links")
    )
    return join_lookup(labeled_nodes, component_sizes, ["leader"], "inner").selectExpr(
        f"node AS {member_col}", "leader", "members", "links"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract (node, parent) edges, where parent < node, until each node points only to its component's minimum."""
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return join_lookup(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        join_lookup(edges, min_parents, ["node"], "inner")
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, has_parent)")
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("degree")
    )
    return degrees.where("has_parent = 1 AND degree > 1").isEmpty()
