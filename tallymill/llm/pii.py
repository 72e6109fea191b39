"""Detect personally identifiable information (PII) using weak supervision.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each one. Expectation-maximisation estimates each labeler's reliability from the votes across the
corpus. The resulting probabilistic labels train a span classifier, which also uses word shape and
neighbouring words as features.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)

from tallymill.llm import pii_kinds
from tallymill.llm.corpus import select_texts
from tallymill.llm.pii_kinds import PII_TYPES, PiiType
from tallymill.llm.spans import build_keyword_pattern, find_matches
from tallymill.llm.weak_supervision import estimate_reliabilities, train_classifier
from tallymill.sources.scratch import materialize


def detect_pii_spans(
    docs: DataFrame,
    pii_types: Mapping[str, PiiType] = PII_TYPES,
    threshold: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Return one row per detected PII span.

    The output columns are ``doc_id``, ``kind``, ``start``, ``end``, ``value``, ``is_base`` and
    ``score``. Offsets are in code points, and ``end`` is exclusive.

    Email addresses, IP addresses, card numbers and international phone numbers are *base* spans:
    they are reported whenever they pass validation, regardless of score, and may overlap. Spans of
    other types are reported if their score reaches the threshold and they overlap no base span.
    The classifier is trained on at most ``max_training_rows`` candidates. Use ``spans.redact`` to
    remove the detected spans from the texts.

    Null and empty texts produce no spans. Rows are deduplicated by id, and rows with a null id are
    ignored.
    """
    searches = {name: pii_type.search for name, pii_type in pii_types.items()}
    votes = build_labeler_votes(pii_types)
    is_base_type = col("kind").isin(
        [name for name, pii_type in pii_types.items() if pii_type.is_base]
    )
    candidates = materialize(
        find_matches(select_texts(docs), searches)
        .withColumns(
            {"votes": array(*votes.values()), "passes": votes["checksum"] >= 0}
        )
        .withColumn("features", _build_features(list(votes)))
        .drop("before", "after")
    )
    reliabilities = estimate_reliabilities(candidates, len(votes))
    score = train_classifier(candidates, reliabilities, max_training_rows)
    spans = candidates.withColumns({"score": score, "is_base": is_base_type}).filter(
        when(is_base_type, col("passes")).otherwise(col("score") >= threshold)
    )
    columns = ("doc_id", "kind", "start", "end", "value", "is_base", "score")
    return _drop_base_overlaps(spans).select(*columns)


def build_labeler_votes(pii_types: Mapping[str, PiiType]) -> dict[str, Column]:
    """Build each labeler's vote on ``find_matches`` rows: 1 (PII), -1 (not PII) or 0 (abstain)."""
    value = col("value")
    before = col("before")
    after = col("after")

    def apply_type_rule(field: str, predicate: Callable[..., Column]) -> Column:
        rules = (
            (name, getattr(pii_type, field)) for name, pii_type in pii_types.items()
        )
        cases = (
            when(col("kind") == name, predicate(rule)) for name, rule in rules if rule
        )
        return coalesce(*cases, lit(None).cast("boolean"))

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return when(is_negative, -1).when(is_positive, 1).otherwise(0)

    def is_preceded_by(keywords: str, max_gap_words: int = 2) -> Column:
        return before.rlike(
            rf"{build_keyword_pattern(keywords)}(?:\W++\p{{L}}++){{0,{max_gap_words}}}\W*+$"
        )

    def is_followed_by(keywords: str) -> Column:
        return after.rlike(rf"^[\x20,(]*+{build_keyword_pattern(keywords)}")

    matches_format = apply_type_rule(
        "form", lambda pattern: value.rlike(f"^(?:{pattern})$")
    )
    is_valid = apply_type_rule("check", lambda validator: validator(value))
    is_repeated_digit = value.rlike(r"^\W*+([0-9])(?:\1|\W)*+$")
    has_non_pii_word = value.rlike(build_keyword_pattern(pii_kinds.NON_PII_WORDS))
    return {
        "form": vote(matches_format, is_repeated_digit),
        "checksum": vote(is_valid, ~is_valid),
        "gazetteer": vote(apply_type_rule("known", value.rlike), has_non_pii_word),
        "cue_before": vote(
            apply_type_rule("cues", is_preceded_by),
            is_preceded_by(pii_kinds.NON_PII_CUES_BEFORE, 1),
        ),
        "cue_after": vote(
            is_followed_by(pii_kinds.PII_CUES_AFTER),
            is_followed_by(pii_kinds.NON_PII_CUES_AFTER),
        ),
    }


def _build_features(labelers: list[str]) -> Column:
    """Build features from the votes and, per PII type, shape and first, last and adjacent words."""
    shape = col("value")
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        shape = regexp_replace(shape, pattern, symbol)
    first_word_pattern = r"(\p{L}++)"
    last_word_pattern = r"(?<!\p{L})(\p{L}++)\P{L}*+$"
    type_features = {
        "any": lit(""),
        "shape": shape,
        "first": lower(regexp_extract("value", first_word_pattern, 1)),
        "last": lower(regexp_extract("value", last_word_pattern, 1)),
        "previous": lower(regexp_extract("before", last_word_pattern, 1)),
        "next": lower(regexp_extract("after", first_word_pattern, 1)),
    }
    return array(
        *(
            concat_ws(":", lit(name), col("votes")[i])
            for i, name in enumerate(labelers)
        ),
        *(
            concat_ws(":", "kind", lit(name), feature)
            for name, feature in type_features.items()
        ),
    )


def _drop_base_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id")
    is_base = col("is_base")
    prev_base_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (prev_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )
    return spans.withColumn("overlaps", overlaps).filter(is_base | ~col("overlaps"))
