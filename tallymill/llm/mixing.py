"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down across domains, languages and sources. If a node cannot fill
its share, the excess is redistributed to its siblings, and only then to its parent's siblings.
Each leaf fills its quota by taking documents in order from its deterministically shuffled epochs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallymill.llm.corpus import prepare_for_text_join, deduplicate_by_id, select_texts
from tallymill.operators.joins import broadcast_if_small, lookup_join
from tallymill.sources.scratch import materialize_with_metrics

HIERARCHY_LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``weights`` maps a node's path, such as ``web``, ``web/en`` or ``web/en/forum``, to its weight
    relative to its siblings. Wildcard paths such as ``*/en`` and ``*/*/forum`` apply when there is
    no exact match. Other nodes use ``default_weight``, and a weight of 0 excludes a node. Null
    languages, null sources and the domains of unmapped sources default to ``unknown``.

    The budget is ``total_tokens``, which defaults to the token count of the corpus. Each document
    is sampled at most ``max_epochs`` times.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (*self.weights.values(), self.default_weight)
        if not all(isfinite(weight) and weight >= 0 for weight in weights):
            raise ValueError("Weights must be finite and not negative")
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "A mixture needs at least one epoch and a budget that is not negative"
            )


def select_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch; ``docs`` also needs ``lang`` and ``source``.

    The output columns are ``doc_id``, its leaf (``domain``, ``lang``, ``source``), the leaf's
    ``quota``, a zero-based ``epoch``, ``token_offset`` in the leaf's token stream, ``n_tokens`` and
    ``tokens_used``. The last two differ only for a document truncated by the quota, so
    ``tokens_used`` sums to exactly the budget, or to the available tokens if there are fewer.

    ``tokens`` is the token count per document and defaults to the word count. Documents with no
    tokens are never sampled. Rows are deduplicated by id, and rows with a null id are ignored. The
    result does not depend on partitioning.
    """
    doc_sizes, metrics = materialize_with_metrics(
        _get_document_sizes(docs, config, tokens), tokens=F.sum("n_tokens")
    )
    budget = (
        (metrics["tokens"] or 0) if config.total_tokens is None else config.total_tokens
    )
    leaves = doc_sizes.groupBy(*HIERARCHY_LEVELS).agg(
        F.sum("n_tokens").alias("leaf_tokens"), count("*").alias("leaf_documents")
    )
    quotas = allocate_leaf_quotas(leaves, config, budget).filter(col("quota") > 0)
    non_empty_docs = doc_sizes.filter(col("n_tokens") > 0)
    return _sample_to_quota(
        lookup_join(non_empty_docs, broadcast_if_small(quotas), HIERARCHY_LEVELS),
        config.seed,
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the full documents sampled by ``select_mixture``, one row per document and epoch.

    Adds ``epoch``, ``token_offset`` and ``tokens_used``, replacing existing columns of those names.
    """
    added_columns = ["epoch", "token_offset", "tokens_used"]
    samples = select_mixture(docs, config, tokens).select("doc_id", *added_columns)
    return (
        deduplicate_by_id(docs)
        .drop(*added_columns)
        .join(prepare_for_text_join(samples), "doc_id")
    )


def allocate_leaf_quotas(
    leaves: DataFrame, config: MixtureConfig, budget: int
) -> DataFrame:
    """Add a ``quota`` column, dropping leaves with no tokens or a zero weight on their path."""
    paths = [HIERARCHY_LEVELS[:depth] for depth in range(1, len(HIERARCHY_LEVELS) + 1)]
    leaves = leaves.filter(col("leaf_tokens") > 0)
    for path in paths:
        leaves = leaves.filter(_get_node_weight(config, path) > 0)
    capacity = (F.sum("leaf_tokens") * config.max_epochs).alias("capacity")
    quotas = None
    for path in paths:
        nodes = (
            leaves.groupBy(*path)
            .agg(capacity)
            .withColumn("weight", _get_node_weight(config, path))
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", lit(budget).cast("bigint"))
        else:
            nodes = nodes.join(
                quotas.withColumnRenamed("quota", "budget"), list(path[:-1])
            )
        quotas = _allocate_sibling_budgets(nodes, path)
    return leaves.join(quotas, list(HIERARCHY_LEVELS))


def _get_document_sizes(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    level_columns = {
        name: coalesce(col(name).cast("string"), lit(UNKNOWN))
        for name in HIERARCHY_LEVELS[1:]
    }
    if tokens is None:
        word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
        doc_sizes = select_texts(docs, **level_columns).withColumn(
            "n_tokens", word_count
        )
    else:
        doc_sizes = select_texts(
            docs, **level_columns, n_tokens=greatest(tokens, lit(0))
        )
    domain = coalesce(_map_lookup(config.domain_of_source, col("source")), lit(UNKNOWN))
    return doc_sizes.select(
        "doc_id", domain.alias("domain"), *level_columns, col("n_tokens").cast("long")
    )


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    if not mapping:
        return lit(None)
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def _get_node_weight(config: MixtureConfig, path: Sequence[str]) -> Column:
    wildcard_path = [*(lit("*") for _ in path[:-1]), path[-1]]
    configured_weights = (
        _map_lookup(config.weights, concat_ws("/", *key))
        for key in (path, wildcard_path)
    )
    return coalesce(*configured_weights, lit(float(config.default_weight)))


def _allocate_sibling_budgets(nodes: DataFrame, path: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, capped at ``capacity``.

    Sorting by capacity per unit of weight puts the capped children first. They are allocated their
    full capacity, and the others share the remainder. Rounding cumulative sums rather than
    individual shares keeps the integer total exact.
    """
    sibling_window = Window.partitionBy(*path[:-1])
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), path[-1])
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    capacity = col("capacity")
    weight = col("weight")
    is_capped = col("is_short")
    remaining_budget = (
        col("budget") - F.sum(capacity).over(cumulative_window) + capacity
    )
    remaining_weight = (
        F.sum(weight).over(sibling_window)
        - F.sum(weight).over(cumulative_window)
        + weight
    )
    uncapped_budget = col("budget") - F.sum(
        when(is_capped, capacity).otherwise(0)
    ).over(sibling_window)
    cumulative_fraction = try_divide(
        "open_weight", F.max("open_weight").over(sibling_window)
    )
    share = least(col("end") - lag("end", 1, 0).over(ordered_window), capacity)
    return (
        nodes.withColumn(
            "is_short", capacity * remaining_weight <= remaining_budget * weight
        )
        .withColumn(
            "open_weight",
            F.sum(when(is_capped, 0).otherwise(weight)).over(cumulative_window),
        )
        .withColumn(
            "end", F.round(uncapped_budget * cumulative_fraction).cast("bigint")
        )
        .select(*path, when(is_capped, capacity).otherwise(share).alias("quota"))
    )


def _sample_to_quota(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Concatenate each leaf's epochs, each in its own seeded order, and truncate at the quota.

    To avoid sorting a leaf of n documents in a single task, its random sort keys are split into
    sqrt(n) ranges. Each range is sorted independently and offset by the token total of the
    preceding ranges.
    """
    last_epoch = expr("(quota - 1) div leaf_tokens").cast("int")
    doc_epochs = (
        doc_sizes.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id"))
        .withColumn("range", floor(col("draw") / 2.0**64 * sqrt("leaf_documents")))
    )
    range_keys = [*HIERARCHY_LEVELS, "quota", "epoch", "range"]
    n_tokens = col("n_tokens")
    cumulative_window = Window.partitionBy(*HIERARCHY_LEVELS).orderBy("epoch", "range")
    range_offsets = (
        doc_epochs.groupBy(*range_keys)
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .select(
            *range_keys,
            (F.sum(n_tokens).over(cumulative_window) - n_tokens).alias("start")
        )
        .filter(col("start") < col("quota"))
    )
    offset_in_range = (
        F.sum(n_tokens).over(Window.partitionBy(*range_keys).orderBy("draw", "doc_id"))
        - n_tokens
    )
    return (
        doc_epochs.join(range_offsets, range_keys)
        .withColumn("token_offset", col("start") + offset_in_range)
        .withColumn("tokens_used", least(n_tokens, col("quota") - col("token_offset")))
        .filter(col("tokens_used") > 0)
        .select(
            "doc_id",
            *HIERARCHY_LEVELS,
            "quota",
            "epoch",
            "token_offset",
            "n_tokens",
            "tokens_used"
        )
    )
