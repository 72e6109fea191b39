"""Tests for the app review plans. The reviews built here are synthetic."""

import re
from datetime import datetime

import pytest

from tallymill.operators.tokens import StopList
from tallymill.plans.reviews import queries, ratings, vocabulary
from tallymill.sources.tables import SCHEMAS, create_local_table
from tests.support import assert_rows_equal, read_table_records


def review(review_id, score, text=None, day=1, app=1, version=None):
    return review_id, app, text, score, version, datetime(2024, 1, day)


def make_reviews(spark, *rows):
    return create_local_table(spark, rows, SCHEMAS["app_reviews"])


@pytest.mark.parametrize("table_bytes", [1000, 10**14], ids=["small", "salted"])
def test_sample_by_quota_takes_latest_reviews_per_score(
    spark, monkeypatch, table_bytes
):
    monkeypatch.setattr(ratings, "estimated_bytes", lambda _: table_bytes)
    five_star_rows = [
        review(1, 5, day=9),
        review(1, 5, day=9),
        review(2, 5),
        review(3, 5),
    ]
    reviews_df = make_reviews(
        spark,
        *five_star_rows,
        review(4, 1),
        review(5, 1),
        review(6, 1, app=2),
        review(7, 6)
    )
    sample = ratings.sample_by_quota(reviews_df, {5: 3, 1: 1}).select(
        "review_id", "rank_no", "sentiment"
    )
    positive = [(1, 1, "positive"), (1, 2, "positive"), (3, 3, "positive")]
    assert_rows_equal(sample, [*positive, (5, 1, "negative"), (6, 1, "negative")])


def test_latest_edit_supersedes_review_even_with_invalid_score(spark):
    reviews_df = make_reviews(
        spark,
        review(1, 1, version="1.0"),
        review(1, 5, day=2),
        review(1, 5, day=2),
        review(2, 3, version="unknown"),
        review(3, 1),
        review(3, 0, day=2),
    )
    assert_rows_equal(
        ratings.aggregate_sentiment_by_version(reviews_df),
        [(1, "unknown", 2, 1, 1, 0, 4.0)],
    )


def test_common_terms_are_excluded_from_all_sentiments_per_app(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("그리고\r\n좋다 \n", encoding="utf-8")
    brand_words = create_local_table(spark, [("Acme",)], "word string")
    stop_list = vocabulary.read_stop_list(str(tmp_path / "stop.txt"), brand_words)
    reviews_df = make_reviews(
        spark,
        review(1, 5, "앱 앱 좋다 그리고 Acme ACME"),
        review(2, 3, "앱 보통"),
        review(3, 1, "앱"),
        review(4, 5, "앱", app=2),
    )
    assert_rows_equal(
        vocabulary.get_distinctive_terms(reviews_df, stop_list),
        [
            (1, "positive", "좋다", 1, 0.5),
            (1, "positive", "acme", 1, 0.5),
            (1, "neutral", "보통", 1, 1.0),
            (2, "positive", "앱", 1, 1.0),
        ],
    )


def test_noun_terms_merge_inflected_forms(spark):
    reviews_df = make_reviews(spark, review(1, 5, "지도는 지도를 지도 상표는 좋아요"))
    stop_list = StopList(create_local_table(spark, [("상표",)], "word string"))
    terms_df = vocabulary.get_distinctive_terms(reviews_df, stop_list, nouns_only=True)
    assert_rows_equal(terms_df, [(1, "positive", "지도", 3, 1.0)])


def test_noun_extraction_reduces_vocabulary_and_keeps_every_review(spark, data_dir):
    reviews = read_table_records(data_dir, "app_reviews")
    words = [
        word for row in reviews for word in re.findall("[가-힣]+", row["review"] or "")
    ]
    rows = queries.review_noun_extraction(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(r["review_id"], r["reviewed_at"]) for r in reviews]
    )
    nouns = [noun for row in rows for noun in (row.nouns or "").split()]
    assert 0.98 * len(words) <= len(nouns) == sum(row.n_nouns for row in rows)
    assert len(set(nouns)) < 0.85 * len(set(words))

    def count_inflected(tokens):
        return sum(token.endswith(("요", "도", "는", "만")) for token in tokens)

    assert count_inflected(nouns) < 0.1 * count_inflected(words)


def test_noun_terms_exclude_stop_words(spark, small_data_dir):
    entries = read_table_records(small_data_dir, "stop_words")
    stop_words = {entry["word"] for entry in entries if entry["list_name"] != "en"}
    terms = {
        row.term for row in queries.review_noun_terms(spark, small_data_dir).collect()
    }
    assert terms and not terms & stop_words
