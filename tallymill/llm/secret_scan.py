"""Secret detection for keys, tokens and passwords.

A high-recall regex generates candidates. Most are false positives such as checksums, identifiers
and placeholders, which are filtered out by a random forest trained on manually labelled findings.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    left,
    lit,
    log2,
    lower,
    regexp_replace,
    right,
    xxhash64,
)

from tallymill.llm.corpus import select_texts
from tallymill.llm.forest import RandomForest, train_random_forest
from tallymill.llm.spans import (
    CONTEXT_CHARS,
    RegexSearch,
    build_keyword_pattern,
    find_matches,
)
from tallymill.operators.partitioning import with_pushdown_barrier
from tallymill.sources.scratch import materialize

_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{1,40}-----)?"
)
_URL_PASSWORD_PATTERN = r"(?<=:)[^\s:@/]{4,}+(?=@)"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:]\x20{0,3}["']?)[^\s"'=:/][^\s"',;]{7,}+"""
_LONG_TOKEN_PATTERN = r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+)*+={0,2}"
CANDIDATE_SEARCH = RegexSearch(
    "|".join(
        [
            _PRIVATE_KEY_PATTERN,
            _URL_PASSWORD_PATTERN,
            _ASSIGNED_VALUE_PATTERN,
            _LONG_TOKEN_PATTERN,
        ]
    ),
    hint=r"[=:-]|(?<![\w+/-])[\w+/-]{20}",
)

# Words that commonly appear in identifiers and placeholders.
DICTIONARY = """
    access account admin and api application auth base build cache change client code config
    connection content context create data database default demo dummy element enter error event
    example factory fake false field file for from function get goes handler here host http index
    insert interface item key list local manager message model name none null number object output
    pass password path placeholder private process property provider public put redacted replace
    request resource response result sample secret server service session set string system test
    text the this time todo token true type update user value version with word your
""".split()

# Prefixes of well-known services' API keys, JWTs and private keys.
_KNOWN_PREFIX_PATTERN = (
    "^(AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[sr]k[-_]|eyJ|-----BEGIN)"
)
# Context keywords for real secrets and for false positives, respectively.
_SECRET_WORDS = (
    "apikey auth authorization bearer credential key passwd password pwd secret token"
)
_BENIGN_WORDS = (
    "checksum commit digest etag example hash id integrity md revision sha uuid"
)
# Path keywords for config files, and for tests, documentation and generated files, respectively.
_CONFIG_PATH_WORDS = "config credentials deploy env prod production secrets settings"
_BENIGN_PATH_WORDS = (
    "doc docs example examples fixtures lock readme sample sum test tests"
)

_FINDING_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class SecretModel:
    forest: RandomForest
    dictionary: Sequence[str]


def train(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_rows: int = 6000,
    trees: int = 24,
    depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on at most ``max_rows`` distinct findings, sampled in hash order.

    ``findings`` contains reviewed output of ``scan_secrets``: the ``value``, the text ``before``
    and ``after`` it, the ``path``, and the ``is_secret`` label. Unlabelled rows are ignored, and
    other nulls are treated as empty strings. With no findings, every candidate scores 0.5.
    """
    label = col("is_secret").cast("int").alias("label")
    labelled = (
        findings.select(*_FINDING_COLUMNS, label)
        .dropna(subset="label")
        .fillna("")
        .distinct()
    )
    keyed = labelled.withColumn("key", xxhash64(lit(seed), *_FINDING_COLUMNS, "label"))
    sample = keyed.orderBy("key").limit(max_rows)
    examples = materialize(
        sample.select("key", "label", _build_features(dictionary).alias("values"))
    )
    return SecretModel(train_random_forest(examples, trees, depth, seed), dictionary)


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: Column, threshold: float = 0.5
) -> DataFrame:
    """Return one row per candidate, with its ``score`` and ``is_secret`` prediction.

    The other columns are ``doc_id``, ``path``, ``start`` and exclusive ``end`` in code points,
    ``value``, ``before`` and ``after``. Pass selected rows to ``spans.redact`` to redact them.

    Null and empty texts have no candidates, and a null path is treated as an empty string.
    Documents are deduplicated by ID, and those with a null ID are dropped.
    """
    texts = select_texts(docs, path=coalesce(path, lit("")))
    candidates = find_matches(texts, {"secret": CANDIDATE_SEARCH})
    featurized = with_pushdown_barrier(
        candidates, values=_build_features(model.dictionary)
    )
    scored = with_pushdown_barrier(
        featurized, score=model.forest.probability(col("values"))
    )
    is_secret = (col("score") >= threshold).alias("is_secret")
    return scored.select(
        "doc_id", "start", "end", *_FINDING_COLUMNS, "score", is_secret
    )


def _build_features(dictionary: Sequence[str]) -> Column:
    """Build a finding's feature vector as an array of small integers."""
    value = col("value")
    path = col("path")
    length = greatest(F.length("value"), lit(1))
    before = right("before", lit(CONTEXT_CHARS))
    after = left("after", lit(CONTEXT_CHARS))
    words_before = regexp_replace(before, "(?<=[a-z])(?=[A-Z])", " ")
    words_longest_first = sorted(
        (word.lower() for word in dictionary), key=len, reverse=True
    )

    def quantize_coverage(pattern: str, text: Column = value) -> Column:
        return F.round(20 - 20 * F.length(regexp_replace(text, pattern, "")) / length)

    def follows_keyword(keywords: str, max_gap_words: int) -> Column:
        gap_pattern = rf"(?:\P{{L}}++\p{{L}}++){{0,{max_gap_words}}}\P{{L}}*+$"
        return words_before.rlike(build_keyword_pattern(keywords) + gap_pattern)

    features = {
        "length": F.round(4 * log2(length)),
        "letter-digit transitions": quantize_coverage(
            "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
        ),
        "case transitions": quantize_coverage("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol transitions": quantize_coverage(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "vowel transitions": quantize_coverage(
            "[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "repeated characters": quantize_coverage(r"(.)(?=\1)"),
        "digits": quantize_coverage("[0-9]+"),
        "known start": value.rlike(_KNOWN_PREFIX_PATTERN),
        "dictionary coverage": quantize_coverage(
            "|".join(map(re.escape, words_longest_first)), lower(value)
        ),
        "settings path": path.rlike(build_keyword_pattern(_CONFIG_PATH_WORDS)),
        "harmless path": path.rlike(build_keyword_pattern(_BENIGN_PATH_WORDS)),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "in a URL": after.startswith("@"),
        "secret word just before": follows_keyword(_SECRET_WORDS, 0),
        "secret word before": follows_keyword(_SECRET_WORDS, 3),
        "harmless word before": follows_keyword(_BENIGN_WORDS, 2),
        "harmless word after": after.rlike(build_keyword_pattern(_BENIGN_WORDS)),
    }
    return array(*(feature.cast("int") for feature in features.values()))
