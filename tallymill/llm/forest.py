"""A random forest (Breiman, 2001) trained with aggregations and scored as a column expression."""

from dataclasses import dataclass
from itertools import accumulate
from math import e, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tallymill.llm.corpus import array_literal
from tallymill.sources.scratch import materialize

# Sentinel threshold for an unsplit node, which routes every row to its left child.
_NO_SPLIT = 2**31 - 1
# Probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = list(accumulate(1 / e / factorial(k) for k in range(6)))


@dataclass(frozen=True)
class RandomForest:
    """An ensemble of complete binary trees stored in flat lists.

    The roots are nodes ``trees`` to ``2 * trees - 1``, and the children of node n are 2n and
    2n + 1. A row goes to the right child if its value for the node's feature exceeds the threshold.
    """

    trees: int
    depth: int
    features: list[int]
    thresholds: list[int]
    shares: list[float]

    def probability(self, feature_values: Column) -> Column:
        """Return the probability of label 1 for a feature array, averaged over all trees."""
        leaf_probabilities = array_literal(self.shares, "double")

        def add_tree_prediction(acc: Column, root: Column) -> Column:
            return (
                acc + leaf_probabilities[self.descend(feature_values, root, self.depth)]
            )

        return aggregate(self.roots(), lit(0.0), add_tree_prediction) / self.trees

    def roots(self) -> Column:
        return sequence(lit(self.trees), lit(2 * self.trees - 1))

    def descend(self, feature_values: Column, root: Column, levels: int) -> Column:
        inner_nodes_end = self.trees << levels
        features = array_literal(self.features[:inner_nodes_end], "int")
        thresholds = array_literal(self.thresholds[:inner_nodes_end], "int")

        def select_child(node: Column, _: Column) -> Column:
            return 2 * node + (feature_values[features[node]] > thresholds[node]).cast(
                "int"
            )

        return aggregate(array_repeat(lit(0), levels), root, select_child)


def train_random_forest(
    examples_df: DataFrame, trees: int, depth: int, seed: int
) -> RandomForest:
    """Train on rows of ``key`` (any hash), ``values`` (small integers) and ``label`` (0 or 1).

    All trees are trained together, one level per pass. Only the selected splits are collected to
    the driver. If there are no examples, every predicted probability is 0.5.
    """
    num_nodes = trees << (depth + 1)
    forest = RandomForest(
        trees, depth, [0] * num_nodes, [_NO_SPLIT] * num_nodes, [0.5] * num_nodes
    )
    uniform_sample = xxhash64(lit(seed), "key", "root") / 2.0**64 + 0.5
    bagged_df = materialize(
        examples_df.withColumn("root", explode(forest.roots()))
        .withColumn(
            "weight",
            sum((uniform_sample > cutoff).cast("int") for cutoff in _POISSON_CDF),
        )
        .filter("weight > 0")
    )

    def assign_nodes(level: int) -> DataFrame:
        return bagged_df.withColumn(
            "node", forest.descend(col("values"), col("root"), level)
        )

    for level in range(depth):
        for node, feature, threshold in _find_best_splits(
            assign_nodes(level), seed
        ).collect():
            forest.features[node], forest.thresholds[node] = feature, threshold
    for node, total, positives in (
        assign_nodes(depth).groupBy("node").agg(*_label_count_aggregates()).collect()
    ):
        forest.shares[node] = positives / total
    return forest


def _label_count_aggregates() -> tuple[Column, Column]:
    return F.sum("weight").alias("rows"), F.sum(col("weight") * col("label")).alias(
        "ones"
    )


def _find_best_splits(assigned_df: DataFrame, seed: int) -> DataFrame:
    """Find each impure node's best split by Gini impurity, using a random third of the features."""
    feature_window = Window.partitionBy("node", "feature")
    left_total, left_positives = (
        F.sum(name).over(feature_window.orderBy("value")) for name in ("rows", "ones")
    )
    total, positives = (F.sum(name).over(feature_window) for name in ("rows", "ones"))

    def impurity(num_rows: Column, num_positives: Column) -> Column:
        return try_divide(num_positives * (num_rows - num_positives), num_rows)

    split_impurity = impurity(left_total, left_positives) + impurity(
        total - left_total, positives - left_positives
    )
    return (
        assigned_df.select(
            "node", "weight", "label", posexplode("values").alias("feature", "value")
        )
        .filter(xxhash64(lit(seed), "node", "feature") % 3 == 0)
        .groupBy("node", "feature", "value")
        .agg(*_label_count_aggregates())
        .repartition("node")
        .withColumn("gain", impurity(total, positives) - split_impurity)
        .filter("gain > 1e-9")
        .groupBy("node")
        .agg(F.max(struct("gain", "feature", "value")).alias("best"))
        .select("node", "best.feature", "best.value")
    )
