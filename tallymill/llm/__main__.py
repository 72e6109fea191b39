"""Run a corpus report on a data directory and write the result to a new Parquet directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import queries
from tallymill.session import build_session


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the secret detection report. Requires a reviewed ``findings`` table for training."""
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    return queries.secret_report(
        docs, queries.read_corpus_table(spark, data_dir, "findings")
    )


def chat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.chat_report(
        queries.read_corpus_table(spark, data_dir, "conversations")
    )


REPORTS = (
    queries.exact_copies,
    queries.near_copies,
    queries.repeat_removal,
    queries.benchmark_leaks,
    queries.toxicity_report,
    queries.quality_report,
    queries.personal_data,
    secret_report,
    queries.source_mixture,
    chat_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    reports_by_name = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m tallymill.llm", description=__doc__
    )
    parser.add_argument("report", choices=reports_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = build_session(f"tallymill {args.report}")
    reports_by_name[args.report](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
