"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm import frames


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    """Return each node as `node_col`, with its minimum neighbour as `lowest`.

    The node is returned as an aggregate rather than as the grouping key. This forces a shuffle on both sides of a join
    on it, which Spark's skew join optimization needs to split a high-degree node's edges across tasks.
    """
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("key")).agg(
        F.min("node").alias(node_col), F.min("root").alias("lowest")
    )
    return min_neighbours_df.drop("key")


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = edges_df.join(_min_neighbours(edges_df, "root"), "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_min_neighbours(edges_df, "node"), "node")
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge (to a smaller node) and no root has any."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, downwards, is_root)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg((F.sum("downwards") + F.max("is_root")).alias("roles"))
        .where("roles > 1")
        .isEmpty()
    )


def connected_components(edges_df: DataFrame, stage: frames.Stager) -> DataFrame:
    """Given undirected edges (node, root), map each node to its component's minimum node as `root`, omitting the roots.

    The edge count never grows, and the number of iterations is logarithmic in practice, even for long chains.
    """
    directed_df = edges_df.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges_df = stage(directed_df.where("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(stage(_large_star(edges_df))))
    return edges_df


def assign_component_ids(df: DataFrame, stage: frames.Stager) -> DataFrame:
    """Replace the `group` column with `component_id`, the smallest ID in the group, and add a `kept` flag.

    `kept` is true for the first row of each group by `row_key`. A row with a null group is a singleton component.
    """
    df = stage(df)
    grouped_df = df.where(F.col("group").isNotNull())
    min_keys_df = stage(
        grouped_df.groupBy("group").agg(F.min("row_key").alias("first"))
    )
    singletons_df = df.where(F.col("group").isNull()).withColumn(
        "first", F.col("row_key")
    )
    combined_df = grouped_df.join(min_keys_df, "group").unionByName(singletons_df)
    columns = {
        "component_id": F.col("first.id"),
        "kept": F.col("row_key") == F.col("first"),
    }
    return combined_df.withColumns(columns).drop("group", "first")
