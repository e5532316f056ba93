"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.frames import with_group_aggregates
from assayline.sources.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in component size, each iteration is
    materialized to the shared directory, and no task ever holds all neighbours of a node.
    """
    edges_df = _materialize_edges(edges_df.toDF("node", "root"))
    while not _is_star_forest(edges_df):
        neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df))
        large_star_df = neighbours_df.filter(F.col("root") > F.col("node")).select(
            F.col("root").alias("node"), "least"
        )
        small_star_df = _with_min_neighbour(
            large_star_df.withColumnRenamed("least", "root")
        )
        edges_df = _materialize_edges(
            small_star_df.select(
                F.explode(F.array("node", "root")).alias("node"),
                F.col("least").alias("root"),
            )
        )
    return edges_df


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    oriented_df = edges_df.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    return materialize(oriented_df.filter(F.col("node") != F.col("root")).distinct())


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return edges_df.select(F.inline(F.array(F.struct("node", "root"), reverse_edge)))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, "node", F.col("root"), [F.min(F.least("node", "root")).alias("least")]
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.bool_or(F.col("root") < F.col("node")) & (F.count("*") > 1))
    )
    return nodes_df.toDF("node", "is_unsettled").filter("is_unsettled").count() == 0
