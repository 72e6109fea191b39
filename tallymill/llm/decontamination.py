"""Detect benchmark contamination in documents.

Sliding windows of the same length as a benchmark item are fingerprinted with SimHash. A
multi-index join finds all items within a Hamming radius, and these candidates are verified by the
exact weighted Jaccard similarity of their shingles.

Fingerprinting every position for every item length would be wasteful. A window cannot reach the
similarity threshold without one of the item's highest-weighted shingles, so an initial scan prunes
text segments that contain none (prefix filtering). This loses no matches, and the corpus is never
shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    log2,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from tallymill.llm import simhash
from tallymill.llm.corpus import select_texts, text_or_empty, exclude_documents
from tallymill.operators.joins import broadcast_if_small
from tallymill.sources.scratch import materialize, materialize_with_metrics

_MAX_SHINGLE_WEIGHT = 16
_ITEM_SHAPE_COLUMNS = ["width", "size"]
# A segment groups a document's windows that have the same shape and start within one window length.
_SEGMENT_KEY_COLUMNS = ["doc_id", *_ITEM_SHAPE_COLUMNS, "origin"]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    A window matches an item if the weighted Jaccard similarity of their ``width``-word shingles is
    at least ``percent``. Words are lowercased runs of letters and digits. A shingle found in n
    items has weight 1 / (1 + log2 n) relative to one found in at most one item, which down-weights
    question templates. An item with fewer than ``width`` words must occur in full, and an item
    with no words never matches.

    Only windows within a Hamming distance of ``radius`` are verified. A verbatim copy has distance
    0; at exactly 80 percent similarity, the default radius has a per-window recall of about 0.99.

    At most ``max_broadcast_rows`` benchmark shingles are broadcast at a time. Larger benchmarks are
    split into chunks, each of which requires its own scan of the corpus.
    """

    width: int = 5
    percent: int = 80
    radius: int = 17
    blocks: int = 6
    max_broadcast_rows: int = 4_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or not 0 < self.blocks <= 64:
            raise ValueError(
                "Width must be positive, percent 1 to 100, and blocks 1 to 64"
            )


def build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report the benchmark items found in each document.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the highest ``similarity`` (0 if there is no
    match) and ``matches``. ``matches`` is sorted by ``item_id`` and holds each item's best window:
    zero-based ``first_word``, ``similarity`` and Hamming ``distance``. Ties go to the earliest
    window.

    ``benchmark_df`` has ``item_id`` and ``text``; its duplicate rows count once. A document shorter
    than an item is treated as a single window. Null and empty texts are never contaminated.
    Documents are deduplicated by id, and rows with a null id are dropped.
    """
    texts_df = select_texts(docs_df)
    match = struct("item_id", "first_word", "similarity", "distance")
    matches_df = (
        _find_benchmark_matches(texts_df, benchmark_df, config)
        .groupBy("doc_id")
        .agg(array_sort(collect_list(match)).alias("matches"))
    )
    matches = coalesce("matches", array())
    return (
        texts_df.select("doc_id")
        .join(matches_df, "doc_id", "left")
        .select(
            "doc_id",
            (F.size(matches) > 0).alias("contaminated"),
            F.size(matches).alias("n_items"),
            coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
            matches.alias("matches"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that ``build_contamination_report`` flags, keeping all columns."""
    return exclude_documents(
        docs_df, _find_benchmark_matches(select_texts(docs_df), benchmark_df, config)
    )


def _find_benchmark_matches(
    texts_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    items_df = benchmark_df.select("item_id", _words(text_or_empty()).alias("words"))
    items_df = items_df.withColumn("item", xxhash64("words")).filter(
        F.size("words") > 0
    )
    item_shingles_df = _build_item_shingles(items_df, config)
    shared_shingles_df = item_shingles_df.groupBy("shingle").count().filter("count > 1")
    weight = ceil(_MAX_SHINGLE_WEIGHT / (1 + log2("count"))).alias("weight")
    weights_df = broadcast_if_small(shared_shingles_df.select("shingle", weight))
    item_shingles_df = materialize(_with_shingle_weights(item_shingles_df, weights_df))

    deltas_df = _compute_window_deltas(
        materialize(_find_candidate_segments(texts_df, item_shingles_df, config)),
        weights_df,
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(_SEGMENT_KEY_COLUMNS)} ORDER BY start)"
    )
    fingerprint = simhash.fingerprint().alias("fingerprint")
    window_hashes_df = (
        deltas_df.select(
            *_SEGMENT_KEY_COLUMNS,
            "start",
            *simhash.build_bit_counters("shingle", "change", over_clause),
        )
        .select(
            *_SEGMENT_KEY_COLUMNS,
            "start",
            fingerprint,
            col("total_weight").alias("window_weight"),
        )
        .distinct()
    )
    item_hashes_df = (
        item_shingles_df.groupBy("item", *_ITEM_SHAPE_COLUMNS)
        .agg(*simhash.build_bit_counters("shingle", "weight"))
        .select(
            "item",
            *_ITEM_SHAPE_COLUMNS,
            fingerprint,
            col("total_weight").alias("item_weight"),
        )
    )
    candidates_df = simhash.join_within_hamming_radius(
        window_hashes_df,
        item_hashes_df,
        _ITEM_SHAPE_COLUMNS,
        config.radius,
        config.blocks,
    )
    best_match = max_by(
        struct(col("start").alias("first_word"), "similarity", "distance"),
        struct("similarity", -col("start")),
    )
    return (
        _verified(materialize(candidates_df), deltas_df, item_shingles_df, config)
        .join(items_df.select("item", "item_id").distinct(), "item")
        .groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[a-z\p{L}\p{N}\p{M}]+"), 0)


def _explode_shingles(tokenized_df: DataFrame) -> DataFrame:
    """Explode ``words`` into one hashed ``shingle`` per zero-based position (``place``)."""
    last_position = F.size("words") - col("width")
    exploded_df = tokenized_df.withColumn(
        "place", explode(when(last_position >= 0, sequence(lit(0), last_position)))
    )
    return exploded_df.withColumn(
        "shingle", xxhash64(F.slice("words", col("place") + 1, "width"))
    )


def _with_shingle_weights(shingles_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    return shingles_df.join(weights_df, "shingle", "left").fillna(
        {"weight": _MAX_SHINGLE_WEIGHT}
    )


def _build_item_shingles(items_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct shingles, their ``width`` and its position count (``size``)."""
    sized_df = items_df.withColumn("width", least(F.size("words"), lit(config.width)))
    sized_df = sized_df.withColumn("size", F.size("words") - col("width") + 1)
    return (
        _explode_shingles(sized_df)
        .select("item", *_ITEM_SHAPE_COLUMNS, "shingle")
        .distinct()
    )


def _find_candidate_segments(
    texts_df: DataFrame, item_shingles_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find segments that may match, with their ``passage`` and ``first``/``last`` window starts."""
    item_window = Window.partitionBy("item")
    preceding_weight = F.sum("weight").over(
        item_window.orderBy(desc("weight"), "shingle")
    ) - col("weight")
    mismatch_budget = F.sum("weight").over(item_window) * (100 - config.percent)
    prefix_df, metrics = materialize_with_metrics(
        item_shingles_df.withColumn(
            "is_needed", preceding_weight * 100 <= mismatch_budget
        )
        .filter("is_needed")
        .select("shingle", *_ITEM_SHAPE_COLUMNS)
        .distinct(),
        rows=count("*"),
        widths=collect_set("width"),
    )
    widths = lit(sorted(metrics["widths"]) or [config.width])
    tokenized_df = texts_df.select("doc_id", _words(col("text")).alias("words"))
    shingles_df = _explode_shingles(tokenized_df.withColumn("width", explode(widths)))
    num_chunks = metrics["rows"] // config.max_broadcast_rows + 1
    chunks = (
        prefix_df.filter(pmod("shingle", lit(num_chunks)) == i)
        for i in range(num_chunks)
    )
    hit_dfs = (
        shingles_df.join(broadcast(chunk_df.drop("width")), "shingle")
        for chunk_df in chunks
    )

    position = col("place")
    size = col("size")
    origin = col("origin")
    min_start = greatest(position - size + 1, lit(0))
    max_start = least(
        position, greatest(F.size("words") - col("width") - size + 1, lit(0))
    )
    origins = sequence(min_start - min_start % size, max_start, size)
    passage = array_join(F.slice("words", origin + 1, 2 * size + col("width") - 2), " ")
    return (
        reduce(DataFrame.union, hit_dfs)
        .withColumn("origin", explode(origins))
        .groupBy(*_SEGMENT_KEY_COLUMNS, passage.alias("passage"))
        .agg(
            F.min(greatest(min_start, origin)).alias("first"),
            F.max(least(max_start, origin + size - 1)).alias("last"),
        )
    )


def _compute_window_deltas(segments_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Compute the weight delta (``change``) as each shingle enters or leaves the sliding window.

    A running sum ordered by ``start`` then aggregates each window's distinct shingles, at a cost
    independent of window length. A repeated shingle enters only after its previous occurrence has
    left.
    """
    position = col("place")
    prev_position = lag(position).over(
        Window.partitionBy(*_SEGMENT_KEY_COLUMNS, "shingle").orderBy(position)
    )
    enter_event = struct(col("enters").alias("start"), col("weight").alias("change"))
    exit_event = struct((position + 1).alias("start"), (-col("weight")).alias("change"))
    shingles_df = (
        _explode_shingles(segments_df.withColumn("words", split("passage", " ")))
        .withColumn("place", position + col("origin"))
        .filter(position.between(col("first"), col("last") + col("size") - 1))
        .drop("passage", "words")
    )
    return (
        _with_shingle_weights(shingles_df, weights_df)
        .repartition(*_SEGMENT_KEY_COLUMNS)
        .withColumn(
            "enters", greatest("first", position - col("size") + 1, prev_position + 1)
        )
        .select(
            *_SEGMENT_KEY_COLUMNS,
            "shingle",
            "last",
            inline(array(enter_event, exit_event)),
        )
        .filter(col("start") <= col("last"))
    )


def _verified(
    candidates_df: DataFrame,
    deltas_df: DataFrame,
    item_shingles_df: DataFrame,
    config: MatchConfig,
) -> DataFrame:
    pair_keys = [*_SEGMENT_KEY_COLUMNS, "item"]
    membership_df = item_shingles_df.select(
        "item", "shingle", lit(True).alias("in_item")
    )
    intersection_delta = when(col("in_item"), col("change"))
    intersection_weight = F.sum(intersection_delta).over(
        Window.partitionBy(*pair_keys).orderBy("start")
    )
    intersections_df = (
        deltas_df.join(
            candidates_df.select(*pair_keys).distinct(), _SEGMENT_KEY_COLUMNS
        )
        .join(membership_df, ["item", "shingle"], "left")
        .select(*pair_keys, "start", intersection_weight.alias("shared"))
        .distinct()
    )
    union_weight = col("window_weight") + col("item_weight") - col("shared")
    return (
        candidates_df.join(intersections_df, [*pair_keys, "start"])
        .filter(col("shared") * 100 >= union_weight * config.percent)
        .withColumn("similarity", col("shared") / union_weight)
    )
