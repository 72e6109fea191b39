"""Distinctive terms in each app's positive, neutral and negative reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from tallymill.functions.text import letter_runs
from tallymill.operators import terms
from tallymill.operators.nouns import extract_nouns, build_noun_lexicon
from tallymill.operators.tokens import StopList
from tallymill.plans.reviews.ratings import sample_by_quota
from tallymill.sources.text_files import read_lines

# A shared term is distinctive if its frequency difference between sentiments is this many standard
# deviations above the mean difference.
DEFAULT_NUM_STDDEVS = 1.0
_TOLERANCE = 1e-9


def read_stop_list(path: str, brand_terms: DataFrame) -> StopList:
    """Build a stop list from a UTF-8 file with one word per line, plus the app's brand terms."""
    stop_words = read_lines(brand_terms.sparkSession, path, "word")
    return StopList(stop_words.union(brand_terms.select("word")))


def get_distinctive_terms(
    reviews: DataFrame,
    stop_list: StopList,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
    max_terms: int = terms.WORD_CLOUD_SIZE,
    nouns_only: bool = False,
) -> DataFrame:
    """Return the top terms per app and sentiment, excluding non-distinctive shared terms.

    A term is shared if it is frequent in both positive and negative reviews. Terms are counted
    over the output of ``sample_by_quota``. With ``nouns_only``, the sampled reviews are first
    reduced to their Korean nouns, using a lexicon built from all reviews.
    """
    sample = sample_by_quota(reviews).select("app_id", "sentiment", "review")
    if nouns_only:
        sample = extract_nouns(
            sample, "review", build_noun_lexicon(reviews, "review"), keep_text=False
        )
        sample = sample.withColumn("review", array_join("nouns", " "))
    tokens = stop_list.remove_from(sample, "review", letter_runs, "tokens")
    group_cols = ["app_id"]
    term_counts = terms.count_terms(
        terms.explode_terms(tokens, col("tokens"), group_cols), group_cols
    )
    return terms.get_distinctive_top_terms(
        term_counts, max_terms, num_stddevs, _TOLERANCE, group_cols
    )
