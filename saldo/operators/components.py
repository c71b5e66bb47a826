"""Connected components of a graph with integer node IDs.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Each node merges into the neighbour with the lowest hash. This
shrinks any graph by a constant fraction, so the number of iterations is logarithmic even for long
chains, and each iteration processes less data than the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.lookup import sample_for_hot_keys, lookup_join
from saldo.sources.scratch import Scratch, temporary_scratch


def connected_components(
    pairs_df: DataFrame, src_col: str, dst_col: str, output_scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return each `node` with its component's representative as `target`, and the node count."""
    with temporary_scratch(pairs_df.sparkSession) as scratch:
        edges_df = scratch.keep(_deduplicate_edges(pairs_df, src_col, dst_col))
        iterations = []
        while True:
            mapping_df, node_count = scratch.keep_and_count(
                _compute_merge_targets(edges_df, seed=len(iterations))
            )
            iterations.append((mapping_df, node_count))
            contracted_df = _relabel_nodes(
                edges_df, ["low", "high"], mapping_df, node_count
            ).filter("low <> high")
            edges_df, edge_count = scratch.keep_and_count(
                _deduplicate_edges(contracted_df, "low", "high")
            )
            if not edge_count:
                break

        labels_df, label_count = iterations.pop()
        for mapping_df, node_count in reversed(iterations):
            labels_df, label_count = (
                _relabel_nodes(mapping_df, ["target"], labels_df, label_count),
                node_count,
            )
        return output_scratch.keep(labels_df), label_count


def _deduplicate_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges_df.select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    ).distinct()


def _compute_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `target`: itself or a neighbour, whichever has the lowest hash."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(str(seed)), node_col)

    min_hash_node = F.when(
        hash_node("low") < hash_node("high"), F.col("low")
    ).otherwise(F.col("high"))
    return (
        edges_df.select(
            F.explode(F.array("low", "high")).alias("node"),
            min_hash_node.alias("preferred"),
        )
        .groupBy("node")
        .agg(F.min_by("preferred", hash_node("preferred")).alias("target"))
    )


def _relabel_nodes(
    df: DataFrame, columns: list[str], mapping_df: DataFrame, mapping_count: int
) -> DataFrame:
    """Replace the node IDs in `columns` with their targets, leaving unmapped nodes unchanged."""
    relabeled_df = df
    for column in columns:
        lookup_df = mapping_df.select(
            F.col("node").alias(column), F.col("target").alias("moved_to")
        )
        relabeled_df = (
            lookup_join(
                relabeled_df,
                lookup_df,
                column,
                dimension_rows=mapping_count,
                sample=sample_for_hot_keys(df),
            )
            .withColumn(column, F.coalesce("moved_to", column))
            .drop("moved_to")
        )
    return relabeled_df
