"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated within each task, then within salted digest groups, and finally across
salts. Each stage groups by the full content, so digests are used only for partitioning and a hash
collision never causes different texts to be treated as equal.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)

from tallymill.llm.corpus import select_texts, exclude_documents
from tallymill.operators.joins import lookup_join, semi_join
from tallymill.sources.scratch import materialize_with_metrics

# A digest is hot if it occurs in more than 1/N of the rows, so there are fewer than N hot digests.
_MAX_HOT_DIGESTS = 10_000
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

DigestFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_duplicate_groups(
    docs_df: DataFrame, salts: int = 64, digest: DigestFunction = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space. Null and empty texts form one group. The smallest id in each group is kept. Documents
    are first deduplicated by id, and rows with a null id are dropped.
    """
    content = regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
        "content"
    )
    contents_df = select_texts(docs_df).select("doc_id", content)
    contents_df = contents_df.withColumn("digest", digest(col("content")))
    digests_df, digest_metrics = materialize_with_metrics(
        contents_df.drop("content"), rows=count("*")
    )
    hot_digests_df = digests_df.groupBy("digest").count()
    hot_digests_df = hot_digests_df.filter(
        col("count") > max(1, digest_metrics["rows"] / _MAX_HOT_DIGESTS)
    )
    groups_df, group_metrics = materialize_with_metrics(
        _aggregate_by_content(contents_df, hot_digests_df, salts),
        collisions=bool_or("collides"),
    )
    members_df = lookup_join(
        digests_df, groups_df.filter(~col("collides")).drop("collides"), ["digest"]
    )
    if group_metrics["collisions"]:
        collisions_df = semi_join(contents_df, groups_df.filter("collides"), ["digest"])
        members_df = members_df.unionByName(_resolve_digest_collisions(collisions_df))
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return members_df.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_duplicate_groups``, with all columns unchanged."""
    return exclude_documents(
        docs_df, find_duplicate_groups(docs_df).filter(~col("kept"))
    )


def _aggregate_by_content(
    contents_df: DataFrame, hot_digests_df: DataFrame, salts: int
) -> DataFrame:
    """Return one row per distinct content, with ``collides`` flagging digest collisions.

    All rows in a task get the same salt, so map-side partial aggregation emits one row per distinct
    content in the task. Digests that are not hot are left unsalted and are fully aggregated by the
    first stage. Their content is dropped before the second stage, so it is shuffled only once.
    """
    is_salted = col("salt").isNotNull()
    partial_groups_df = (
        contents_df.join(broadcast(hot_digests_df), "digest", "left")
        .withColumn(
            "salt", when(col("count").isNotNull(), spark_partition_id() % salts)
        )
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("winner"), count("*").alias("copies"))
    )
    return (
        partial_groups_df.withColumn("content", when(is_salted, col("content")))
        .repartition("digest")
        .groupBy("digest", "content", when(~is_salted, col("winner")))
        .agg(F.min("winner").alias("keep_id"), F.sum("copies").alias("group_size"))
        .select("digest", "keep_id", "group_size")
        .withColumn("collides", count("*").over(Window.partitionBy("digest")) > 1)
    )


def _resolve_digest_collisions(collisions_df: DataFrame) -> DataFrame:
    """Assign documents with colliding digests to their groups by joining on the full content."""
    groups_df = collisions_df.groupBy("content").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return lookup_join(collisions_df, groups_df, ["content"]).drop("content")
