"""Connected components by repeated linking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskloom.llm.scratch import Materializer
from riskloom.operators.lookup import broadcast_if_small


def connected_components(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``(id, component)``, where ``component`` is the smallest connected id. Root nodes are omitted.

    ``pairs_df`` is an edge list with two integer columns. In each iteration, a node keeps only the edge to its
    smallest neighbour, shortcut to that neighbour's own smallest neighbour, and transfers its other edges to that
    neighbour. The edge count never grows, chain lengths halve, and no step collects a whole component. High-degree
    nodes appear only in partial aggregations and in joins of materialized tables, which are broadcast when small and
    otherwise rely on Spark's skew join handling.
    """
    edges_df = materialize(_orient_edges(pairs_df, *pairs_df.columns))
    while True:
        has_multiple_parents = (F.min("parent") < F.max("parent")).alias("forked")
        nodes_df = broadcast_if_small(
            materialize(
                edges_df.groupBy("id").agg(
                    F.min("parent").alias("best"), has_multiple_parents
                )
            )
        )
        grandparents_df = nodes_df.select(
            col("id").alias("parent"), col("best").alias("above")
        )
        uncompressed_df = nodes_df.withColumnRenamed("best", "parent").join(
            grandparents_df, "parent", "left_semi"
        )
        if nodes_df.where("forked").isEmpty() and uncompressed_df.isEmpty():
            return nodes_df.select("id", col("best").alias("component"))

        new_src = when(col("parent") == col("best"), col("id")).otherwise(col("best"))
        joined_df = edges_df.join(nodes_df, "id").join(
            grandparents_df, "parent", "left"
        )
        edges_df = materialize(
            _orient_edges(joined_df, new_src, coalesce("above", "parent"))
        )


def _orient_edges(df: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Return edges as ``(id, parent)``, directed from the larger id to the smaller, with self-loops removed."""
    return df.select(
        greatest(src, dst).alias("id"), least(src, dst).alias("parent")
    ).where("id > parent")
