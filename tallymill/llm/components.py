"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.corpus import write_intermediate_table
from tallymill.operators.joins import broadcast_if_small, lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest node in its component.

    ``edges_df`` has two integer columns. Each iteration draws a new random order and merges every
    node into the first among itself and its neighbours. This shrinks any graph by a constant
    factor, so even a long chain takes a logarithmic number of iterations. The edges of high-degree
    nodes are aggregated map-side.
    """
    # A checkpoint would retain Spark's size estimate, whose digit count triples every iteration.
    mappings = []
    remaining_df = write_intermediate_table(edges_df.toDF("a", "b"))
    while not (mappings and remaining_df.isEmpty()):
        mappings.append(
            broadcast_if_small(_select_merge_targets(remaining_df, seed=len(mappings)))
        )
        remaining_df = write_intermediate_table(
            _contract_edges(remaining_df, mappings[-1])
        )
    roots_df = mappings[0]
    for mapping_df in mappings[1:]:
        roots_df = roots_df.join(mapping_df.toDF("target", "onward"), "target", "left")
        roots_df = roots_df.select("node", coalesce("onward", "target").alias("target"))
    component_ids_df = roots_df.groupBy("target").agg(
        F.min("node").alias("component_id")
    )
    return lookup_join(roots_df, component_ids_df, ["target"]).select(
        "node", "component_id"
    )


def to_bidirectional_edges(edges_df: DataFrame) -> DataFrame:
    """Expand each ``a``-``b`` edge into a ``node`` and ``neighbour`` row for each direction."""
    directions = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return edges_df.select(inline(array(*directions)))


def _select_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), name) for name in ("node", "neighbour")
    )
    target = when(node_hash < neighbour_hash, col("node")).otherwise(col("neighbour"))
    return (
        to_bidirectional_edges(edges_df)
        .groupBy("node")
        .agg(min_by("neighbour", neighbour_hash).alias("neighbour"))
        .select("node", target.alias("target"))
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    remapped_df = edges_df.join(mapping_df.toDF("a", "new_a"), "a").join(
        mapping_df.toDF("b", "new_b"), "b"
    )
    return (
        remapped_df.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
