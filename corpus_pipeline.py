"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data directory contains ``documents``, ``labels`` and ``benchmark``. Each stage reads the full
output of the previous stage and passes every column through unchanged. Null text is treated as
empty, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    mixing,
    queries,
    toxicity,
)
from tallymill.session import build_session
from tallymill.sources.scratch import make_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the ``labels`` table.

    Rows are scored on text alone, so duplicate rows and null ids get no special handling.
    """
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Null and empty texts count as duplicates of each other. This stage and all later stages drop
    rows with a null id and keep one row per id.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates.

    Documents are linked at 80 percent Jaccard similarity over 5-word shingles. Texts with no
    words never match and are kept.
    """
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(width=5, percent=80)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Texts with no words are kept."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mixture, excluding texts with no words.

    Adds ``epoch``, ``token_offset`` and ``tokens_used``, overwriting columns with those names.
    """
    return mixing.mix_documents(docs, queries.MIXTURE_CONFIG)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mixture.

    Each stage's output is written as Parquet to a new directory named after the stage and read
    back, by default under ``spark.checkpoint.dir``. Existing directories are never overwritten.
    """
    output_dir = output_dir or make_scratch_path(spark, "pipeline")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        path = f"{output_dir}/{name}"
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(
        build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir
    ).show()
