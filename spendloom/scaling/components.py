"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from spendloom import settings
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet


def connected_components(
    edges_df: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Label each linked ``node`` with a representative of its ``component``, given ``source``/``target`` edges.

    Each iteration reorders the nodes randomly and merges each node into the first among itself and its
    neighbours. This shrinks the graph by a constant factor on average, so even a long chain takes a
    logarithmic number of iterations, and high-degree nodes are only ever aggregated.

    ``small_graph_solver`` optionally replaces the final iterations. It receives the remaining graph once it has
    at most ``spark.spendloom.groupRows`` edges, and returns those nodes with their components.
    """
    merge_mappings = []
    for iteration in count():
        edges_df = checkpoint_to_parquet(
            edges_df.filter(col("source") != col("target")).distinct()
        )
        edge_count = edges_df.count()
        if not edge_count:
            break
        if small_graph_solver and edge_count <= settings.get_max_group_rows(
            edges_df.sparkSession
        ):
            merge_mappings.append(
                LookupTable(small_graph_solver(edges_df).toDF("_from", "_into"))
            )
            break
        mapping = LookupTable(_choose_merge_targets(edges_df, iteration))
        merge_mappings.append(mapping)
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "source", mapping), "target", mapping
        )
    if not merge_mappings:
        return edges_df.toDF("node", "component")
    components_df = merge_mappings[0].table.toDF("node", "component")
    for mapping in merge_mappings[1:]:
        components_df = _relabel_nodes(components_df, "component", mapping)
        if not mapping.fits_broadcast:
            components_df = checkpoint_to_parquet(components_df)
    return components_df


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    source_hash, target_hash = (
        xxhash64(endpoint, lit(seed)) for endpoint in ("source", "target")
    )
    endpoints_df = edges_df.select(
        explode(array("source", "target")).alias("_from"),
        when(source_hash <= target_hash, col("source"))
        .otherwise(col("target"))
        .alias("first"),
        least(source_hash, target_hash).alias("position"),
    )
    return endpoints_df.groupBy("_from").agg(min_by("first", "position").alias("_into"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: LookupTable) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    joined_df = mapping.join(df.withColumn("_from", col(node_col)), ["_from"], "left")
    return joined_df.withColumn(node_col, coalesce("_into", node_col)).drop(
        "_from", "_into"
    )
