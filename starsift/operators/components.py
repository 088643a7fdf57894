"""Connected components of the bipartite user-item rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.distribute import with_group_aggregates
from starsift.sources.scratch import materialize


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, parents, children)"
    )
    role_counts = endpoints.groupBy("node").agg(
        F.expr("sum(parents) + max(children)").alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (high, low) with `high > low` to one edge from each node to its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014). Neither increases the edge count,
    and the number of iterations is logarithmic rather than linear in the length of the longest path.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        min_neighbors = (
            edges.groupBy("high")
            .agg(F.min("low").alias("lowest"))
            .withColumnRenamed("high", "low")
        )
        large_star = edges.join(materialize(min_neighbors), "low", "left").selectExpr(
            "high", "coalesce(lowest, low) AS low"
        )
        small_star = with_group_aggregates(
            large_star.distinct(), "high", lowest=F.min("low")
        ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        edges = materialize(small_star.distinct())
    return edges


def rating_components(cells: DataFrame) -> DataFrame:
    """Return each item's `component` (its minimum item ID) and that component's item, user and rating counts.

    Each item a user rated is linked to that user's minimum item ID. This preserves connectivity with one edge
    per rating and removes user nodes from the iteration.
    """
    anchored = with_group_aggregates(cells, "user_id", anchor=F.min("item_id"))
    edges = materialize(anchored.groupBy("item_id", "anchor").count())
    star_edges = find_connected_components(
        edges.filter("item_id <> anchor").selectExpr("item_id AS high", "anchor AS low")
    )

    item_counts = edges.groupBy("item_id").agg(
        F.sum("count").alias("cells"),
        F.expr("sum(if(item_id = anchor, count, 0))").alias("anchored_users"),
    )
    item_components = item_counts.join(
        star_edges.toDF("item_id", "low"), "item_id", "left"
    ).withColumn("component", F.coalesce("low", "item_id"))
    with_sizes = with_group_aggregates(
        item_components,
        "component",
        n_items=F.count("*"),
        n_users=F.sum("anchored_users"),
        n_cells=F.sum("cells"),
    )
    return with_sizes.select("item_id", "component", "n_items", "n_users", "n_cells")
