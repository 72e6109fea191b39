"""Queries that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from tallymill.llm import (
    chat_trees,
    decontamination,
    exact_dedup,
    jaccard_join,
    mixing,
    pii,
    quality,
    repeated_passages,
    secret_scan,
    toxicity,
)
from tallymill.llm.chat_template import read_vocabulary
from tallymill.llm.pii_kinds import PII_TYPES
from tallymill.sources.tables import SCHEMAS, get_table_path

CORPUS_SCHEMAS = {
    "documents": SCHEMAS["documents"],
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "findings": "value string, before string, after string, path string, is_secret boolean",
}

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

_SOURCES_BY_DOMAIN = {"web": range(10), "news": range(10, 16), "books": range(16, 20)}
MIXTURE_CONFIG = mixing.MixtureConfig(
    domain_of_source={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCES_BY_DOMAIN.items()
        for source_id in source_ids
    },
    weights={
        "web": 5,
        "news": 3,
        "books": 2,
        "*/en": 3,
        "books/en": 1.5,
        "*/*/src0": 2,
    },
    max_epochs=2,
    seed=42,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``CORPUS_SCHEMAS`` from a data directory."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group: retained document, size and text digest."""
    groups = exact_dedup.find_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumnRenamed("digest", "text_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture using ``MIXTURE_CONFIG``, one row per document occurrence."""
    return mixing.select_mixture(
        read_corpus_table(spark, data_dir, "documents"), MIXTURE_CONFIG
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by type, base span digest and full span list.

    Spans are formatted as ``kind:start:end``, ordered by start and then kind, and comma-separated.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    kind_ordinal = array_position(lit(list(PII_TYPES)), col("kind"))
    spans = pii.detect_pii_spans(docs).withColumn("kind_no", kind_ordinal)
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return _collect_spans_by_document(
        docs, spans, "start", "kind_no", "kind", "end", "is_base"
    ).select(
        "doc_id",
        *(
            count_spans(name).alias(f"n_{name}")
            for name, pii_type in PII_TYPES.items()
            if pii_type.is_base
        ),
        sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each document's candidate and secret counts, and its secret spans as ``start:end``.

    The random forest is trained on the labelled ``findings``. The ``source`` column is used as
    the document path.
    """
    candidates = secret_scan.scan_secrets(
        docs, secret_scan.train(findings), col("source")
    )
    secrets = F.filter("spans", lambda span: span["is_secret"])
    return _collect_spans_by_document(
        docs, candidates, "start", "end", "is_secret"
    ).select(
        "doc_id",
        size("spans").cast("bigint").alias("n_candidates"),
        size(secrets).cast("bigint").alias("n_secrets"),
        _format_spans(secrets, "start", "end").alias("spans"),
    )


def chat_report(turns: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Encode conversations as prefix trees, decode them, and return each one's sizes and digests."""
    vocabulary = read_vocabulary(vocabulary_path)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return chat_trees.decode_conversations(
        chat_trees.build_prefix_trees(turns, vocabulary), vocabulary
    ).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "tree_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, their IDs, and how closely they match."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(col("matches.item_id").cast("array<string>"), ",")
    report = decontamination.build_contamination_report(docs, items)
    return report.withColumn("item_ids", item_ids).drop("matches")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity of 4-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join.find_near_duplicate_groups(
        docs, jaccard_join.SimilarityConfig(width=4, percent=85)
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes and return per-document counts and a digest of the rest."""
    deduplicated = repeated_passages.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), 200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, holding out one third."""
    labels = _read_training_labels(spark, data_dir, "toxic", _is_toxicity_holdout())
    return toxicity.train(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = toxicity.toxicity_scores(docs, train_toxicity_model(spark, data_dir))
    return _scores_to_predictions(scores, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag (one fifth is held out)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _assign_fold(5) == 0
    model = quality.train(
        docs, _read_training_labels(spark, data_dir, "quality", is_holdout)
    )
    return _scores_to_predictions(
        quality.quality_scores(docs, model), is_holdout, QUALITY_THRESHOLD
    )


def _collect_spans_by_document(
    docs: DataFrame, spans: DataFrame, *fields: str
) -> DataFrame:
    sorted_spans = array_sort(collect_list(struct(*fields))).alias("spans")
    doc_ids = docs.select("doc_id").dropna().distinct()
    doc_spans = doc_ids.join(
        spans.groupBy("doc_id").agg(sorted_spans), "doc_id", "left"
    )
    return doc_spans.withColumn("spans", coalesce("spans", array()))


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3) == 1


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    return labels.select("doc_id", col(label_col).alias("label"))


def _scores_to_predictions(
    scores: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
