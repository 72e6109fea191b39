"""Exact Jaccard similarity self-join on word shingles, using multiple prefix filters.

Two similar documents share a prefix shingle under every global ordering. Candidate pairs are
generated from the first ordering's prefixes and must pass the prefix filters of all other
orderings before their texts are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    min_by,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    zip_with,
)

from tallymill.llm.components import to_bidirectional_edges, connected_components
from tallymill.llm.corpus import (
    select_texts,
    exclude_documents,
    write_intermediate_table,
)
from tallymill.llm.shingle_prefixes import (
    BLOCK_BYTES,
    SIGNATURE_WORDS,
    compute_prefixes,
)
from tallymill.operators.joins import broadcast_if_small, lookup_join
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose ``width``-word shingles have at least ``percent``% Jaccard similarity.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``width``
    words forms a single shingle. Null texts and texts without words have no shingles and never
    match. ``orders`` and ``block_bytes`` affect performance only, not the result.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Width and orders must be positive, and percent from 1 to 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the doc's group.

    Groups are the connected components of the full similarity graph, but pairs already known to be
    connected skip verification. Each document is first compared with one pivot per prefix shingle,
    which connects most of a near-duplicate group in linear time. The remaining candidate pairs
    are verified in a second pass.

    Rows are deduplicated by id, and rows with a null id are ignored.
    """
    sets = _materialize_shingle_sets(docs, similarity)
    postings = write_intermediate_table(_build_postings(sets, similarity))
    pivot_pairs = materialize(_distinct_pairs(postings, "pivot"))
    pivot_edges = materialize(_verified(pivot_pairs, sets, similarity).select("a", "b"))
    # Posting lists with only two documents are already covered, since one of them is the pivot.
    remaining_postings = _with_signatures(postings.filter("documents > 2"), sets)
    cross_cluster_pairs = _find_cross_cluster_pairs(
        remaining_postings, pivot_edges, similarity
    )
    unverified_pairs = materialize(
        cross_cluster_pairs.join(pivot_pairs, ["a", "b"], "left_anti")
    )
    cross_cluster_edges = _verified(unverified_pairs, sets, similarity).select("a", "b")
    components = materialize(
        connected_components(pivot_edges.union(cross_cluster_edges))
    )
    doc_components = lookup_join(_map_docs_to_nodes(sets), components, ["node"], "left")
    singletons = sets.filter(col("set_key").isNull())
    return doc_components.select(
        "doc_id", "n_shingles", coalesce("component_id", "node").alias("component_id")
    ).union(singletons.select("doc_id", "n_shingles", "doc_id"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return pairs ``a`` < ``b`` with intersection size ``n_shared`` and union size ``n_either``.

    Documents with identical shingle sets are represented by their smallest id, and the others are
    paired only with that representative. All similar pairs of distinct sets are returned, so the
    output can be quadratic in group size. ``find_near_duplicate_groups`` avoids this cost.
    """
    sets = _materialize_shingle_sets(docs, similarity)
    postings = _with_signatures(_build_postings(sets, similarity), sets)
    postings = write_intermediate_table(postings).withColumn("cluster", col("doc_id"))
    duplicate_sets = _map_docs_to_nodes(sets).filter(col("node") != col("doc_id"))
    return _verified(
        _find_candidate_pairs(postings, postings, similarity), sets, similarity
    ).union(duplicate_sets.select("node", "doc_id", "n_shingles", "n_shingles"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    groups = find_near_duplicate_groups(docs, similarity)
    return exclude_documents(docs, groups.filter(col("doc_id") != col("component_id")))


def _materialize_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    prefix_args = (
        similarity.width,
        similarity.percent,
        similarity.orders,
        similarity.block_bytes,
    )
    return write_intermediate_table(compute_prefixes(select_texts(docs), *prefix_args))


def _map_docs_to_nodes(sets: DataFrame) -> DataFrame:
    """Map each document that may have matches to the ``node`` representing its shingle set."""
    members = sets.filter(col("set_key").isNotNull()).select(
        "doc_id", "n_shingles", "set_key"
    )
    nodes = members.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    return lookup_join(members, nodes, ["set_key"])


def _can_meet_threshold(
    max_overlap: Column, total_size: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether ``max_overlap`` meets the threshold for two sets of this combined size."""
    return max_overlap * (100 + similarity.percent) >= total_size * similarity.percent


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one row per distinct set and prefix shingle.

    Only shingles that could be the set's first overlap with a similar set are kept. ``remaining``
    counts the set's shingles from that position onward. A shingle's ``pivot`` is the document with
    the fewest rarer shingles, which makes it the most likely original of the others.
    """
    position = col("n_unshared") + col("index")
    postings = (
        sets.filter(col("set_key").isNotNull())
        .groupBy("set_key", "n_shingles", "n_unshared", "prefix")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("*", posexplode("prefix").alias("index", "shingle"))
        .select(
            "shingle",
            "doc_id",
            "n_shingles",
            (col("n_shingles") - position).alias("remaining"),
        )
    )
    n_rarer_shingles = col("n_shingles") - col("remaining")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("documents"),
        F.min("n_shingles").alias("smallest"),
        min_by("doc_id", shiftleft(n_rarer_shingles, 32) + F.hash("doc_id")).alias(
            "pivot"
        ),
    )
    return (
        lookup_join(postings, shingle_stats.filter("documents > 1"), ["shingle"])
        .filter(
            _can_meet_threshold(
                col("remaining"), col("n_shingles") + col("smallest"), similarity
            )
        )
        .drop("smallest")
    )


def _find_cross_cluster_pairs(
    postings: DataFrame, edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs whose documents are not already in the same cluster.

    A document's cluster is the highest-degree node among itself and its neighbours. In any
    cross-cluster pair, at least one document is outside the largest cluster for the shared
    shingle, so one side of the join can be restricted to those documents.
    """
    bidirectional_edges = to_bidirectional_edges(edges)
    degrees = bidirectional_edges.groupBy("neighbour").count()
    cluster_candidates = lookup_join(
        bidirectional_edges, degrees, ["neighbour"]
    ).unionByName(degrees.withColumn("node", col("neighbour")))
    clusters = cluster_candidates.groupBy(col("node").alias("doc_id")).agg(
        F.max(struct("count", "neighbour"))["neighbour"].alias("cluster")
    )
    clustered = postings.join(broadcast_if_small(clusters), "doc_id", "left")
    clustered = materialize(
        clustered.withColumn("cluster", coalesce("cluster", "doc_id"))
    )
    largest_clusters = (
        clustered.groupBy("shingle", "cluster")
        .count()
        .groupBy("shingle")
        .agg(F.max(struct("count", "cluster"))["cluster"].alias("largest"))
    )
    probe_postings = lookup_join(clustered, largest_clusters, ["shingle"]).filter(
        "cluster != largest"
    )
    return _find_candidate_pairs(probe_postings, clustered, similarity)


def _with_signatures(postings: DataFrame, sets: DataFrame) -> DataFrame:
    return postings.join(
        sets.select("doc_id", "n_unshared", "signature").dropna(), "doc_id"
    )


def _find_candidate_pairs(
    probe_postings: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster pairs that share a prefix shingle and could meet the threshold.

    The symmetric difference of two sets includes their unshared shingles, plus at least one
    shingle per differing signature bit (Sandes, Teodoro and Melo, 2020). This bitmap filter runs
    inside the join, so a large group of similar texts below the threshold produces no pairs.
    """
    columns = (
        "doc_id",
        "cluster",
        "n_shingles",
        "n_unshared",
        "remaining",
        "signature",
    )
    other_postings = postings.select(
        "shingle", *(col(name).alias(f"other_{name}") for name in columns)
    )
    total_size = col("n_shingles") + col("other_n_shingles")
    min_difference = col("n_unshared") + col("other_n_unshared")
    for word in range(SIGNATURE_WORDS):
        min_difference += expr(
            f"bit_count(signature[{word}] ^ other_signature[{word}])"
        )
    max_overlap = least(
        "remaining", "other_remaining", shiftright(total_size - min_difference, 1)
    )
    is_candidate = _can_meet_threshold(max_overlap, total_size, similarity)
    candidates = (
        probe_postings.join(other_postings, "shingle")
        .filter(is_candidate)
        .filter("cluster != other_cluster")
    )
    return _distinct_pairs(candidates, "other_doc_id")


def _distinct_pairs(rows: DataFrame, other_id_col: str) -> DataFrame:
    ordered_ids = (
        least("doc_id", other_id_col).alias("a"),
        greatest("doc_id", other_id_col).alias("b"),
    )
    return (
        rows.filter(col("doc_id") != col(other_id_col)).select(*ordered_ids).distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs that pass the remaining prefix filters and the exact Jaccard similarity check."""
    width = similarity.width

    def build_shingles(text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))

    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            intersection_sizes, union_sizes = [], []
            for texts in zip(batch["a_text"], batch["b_text"]):
                shingles_a, shingles_b = (
                    build_shingles(text.as_py()) for text in texts
                )
                intersection_sizes.append(len(shingles_a & shingles_b))
                union_sizes.append(
                    len(shingles_a) + len(shingles_b) - intersection_sizes[-1]
                )
            sizes = {
                "n_shared": pa.array(intersection_sizes, "int64"),
                "n_either": pa.array(union_sizes, "int64"),
            }
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], **sizes})

    doc_lookup = sets.filter(col("set_key").isNotNull()).select(
        "doc_id", "other_prefixes", "text"
    )
    for side in "ab":
        pairs = pairs.join(
            doc_lookup.toDF(side, f"{side}_prefixes", f"{side}_text"), side
        )
    filters_passed = zip_with("a_prefixes", "b_prefixes", arrays_overlap)
    return (
        pairs.filter(~array_contains(filters_passed, False))
        .select("a", "b", "a_text", "b_text")
        .mapInArrow(
            compute_overlaps, "a bigint, b bigint, n_shared bigint, n_either bigint"
        )
        .filter(col("n_shared") * 100 >= col("n_either") * similarity.percent)
    )
