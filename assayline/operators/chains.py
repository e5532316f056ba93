"""Resolve chains of id-to-id links of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.sources.scratch import materialize

# Pointer jumps between materializations. Each pass multiplies the distance covered by this value plus one.
_JUMPS_PER_PASS = 3


def resolve_chains(links: DataFrame, node_col: str, successor_col: str) -> DataFrame:
    """Resolve the path from each node, given one row per node with a null ``successor_col`` for terminal nodes.

    ``fate`` is ``ends``, ``dangling`` (the path reaches an id with no row) or ``loop``. For paths that terminate,
    ``end`` holds the terminal node and ``hops`` the path length.

    Uses pointer jumping: each unresolved path is extended by the known path from its last node, so the number of
    passes is logarithmic in the longest path's length. If a pass resolves nothing, all remaining paths lead to cycles,
    because any other unresolved path has a suffix short enough to be resolved in a single pass.
    """
    is_unresolved = F.col("fate") == "open"
    paths = links.select(
        F.col(node_col).alias("start"),
        F.coalesce(successor_col, node_col).alias("end"),
        F.isnotnull(successor_col).cast("bigint").alias("hops"),
        F.when(F.isnull(successor_col), "ends").otherwise("open").alias("fate"),
    )
    previous_count = None
    unresolved_count = paths.filter(is_unresolved).count()
    while unresolved_count not in (0, previous_count):
        extended = paths.filter(is_unresolved)
        for _ in range(_JUMPS_PER_PASS):
            extended = _extend_paths(extended, paths)
        paths = materialize(
            paths.filter(~is_unresolved).union(extended).hint("rebalance")
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter(is_unresolved).count()

    terminates = F.col("fate") == "ends"
    return paths.select(
        F.col("start").alias(node_col),
        F.when(is_unresolved, "loop").otherwise(F.col("fate")).alias("fate"),
        F.when(terminates, F.col("end")).alias("end"),
        F.when(terminates, F.col("hops")).alias("hops"),
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path by the known path from its last node. Resolved paths are unchanged."""
    suffixes = known_paths.toDF("end", "onward_end", "onward_hops", "onward_fate")
    return paths.join(suffixes, "end", "left").select(
        "start",
        F.coalesce("onward_end", "end").alias("end"),
        (F.col("hops") + F.zeroifnull("onward_hops")).alias("hops"),
        F.coalesce("onward_fate", F.lit("dangling")).alias("fate"),
    )
