"""Connected components by star contraction.

Each edge points from a ``node`` to a smaller ``parent``. Each iteration combines the small-star and large-star
operations of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic in the length of a chain.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.skew import join_lookup
from loanloom.sources.scratch import passing_folder, staged


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    degrees = (
        edges.selectExpr("stack(2, node, true, parent, false) AS (node, has_parent)")
        .groupBy("node")
        .agg(
            F.expr("count(*) AS neighbours"),
            F.expr("bool_or(has_parent) AS has_parent"),
        )
    )
    return degrees.where("has_parent AND neighbours > 1").count() == 0


def _contracted(edges: DataFrame, folder: str) -> DataFrame:
    """Run one iteration: link each node to its smallest grandparent, and its other parents to its smallest parent."""
    with passing_folder(edges.sparkSession, "parents") as temp_folder:
        min_parents = staged(
            edges.groupBy("node").agg(F.min("parent").alias("smallest")), temp_folder
        )
        joined_df = join_lookup(edges, min_parents, "node", spread_by=["parent"])
        joined_df = join_lookup(
            joined_df,
            min_parents.toDF("parent", "grandparent"),
            "parent",
            spread_by=["node"],
            census=edges,
        )
        contracted_edges = joined_df.selectExpr(
            "if(parent = smallest, node, smallest)", "coalesce(grandparent, parent)"
        )
        return staged(_canonicalize_edges(contracted_edges), folder)


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    return (
        links.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )


def connected_components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``parent``, the smallest node in its component.

    Component roots have no row of their own. Each iteration is written to shared storage, so losing an executor costs
    at most one iteration, and is deleted once the next is written. The result is stored in the scratch ``folder``.
    """
    spark = links.sparkSession
    with ExitStack() as cleanup_stack:
        edges = staged(
            _canonicalize_edges(links),
            cleanup_stack.enter_context(passing_folder(spark, "edges")),
        )
        while not _is_star_forest(edges):
            with cleanup_stack.pop_all():
                edges = _contracted(
                    edges, cleanup_stack.enter_context(passing_folder(spark, "edges"))
                )
        return staged(edges, folder)
