"""Unsupervised extraction of Korean noun stems from a corpus.

Korean attaches particles to nouns and other endings to verbs and adjectives, and many words are
ambiguous: 가게 is a shop, or a form of "to go". Corpus statistics resolve the ambiguity, because a
true stem occurs with several endings of its word class and a spurious one does not. This needs no
dictionary and improves with more text, but it is not a full morphological analysis: compounds are
not split, and a missing space is detected only if both words also occur separately in the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    flatten,
    inline,
    least,
    left,
    length,
    lit,
    max_by,
    right,
    sequence,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from tallymill.functions.text import matches
from tallymill.operators.joins import broadcast_if_small, lookup_join
from tallymill.operators.tokens import (
    coalesce_empty_tokens,
    collect_in_token_order,
    aggregate_tokens,
)
from tallymill.sources.scratch import materialize

# Particles that attach only to nouns.
CASE_PARTICLES = """
    이 가 를 의 에 로 와 과 랑 으로 에서 에게 한테 께서 부터 까지 보다 처럼 마다 조차 밖에 이나 이랑
    에는 에도 로는 로도 에서는 에서도 으로는 으로도 까지는
""".split()

# Other particles, and forms of the copula ("to be"), that may follow a noun.
OTHER_PARTICLES = (
    "은 는 을 도 만 요 만은 이다 이요 예요 이에요 입니다 인데 이고 이네요".split()
)

# Forms of hada ("to do"), which follow a noun or a bound root.
HADA_VERB_ENDINGS = """
    하다 하고 하는 하게 하면 하죠 하지만 하네요 합니다 해도 해서 해요 했어요 했는데 했습니다
""".split()

# Endings of conjugated verbs and adjectives.
PREDICATE_ENDINGS = """
    다 고 게 죠 은 는 을 니다 네요 세요 지요 지만 는데 은데 으면 습니다 어요 아요 어서 아서 어도
    아도 었다 았다 겠다 었어요 았어요 었는데 았는데 었습니다 았습니다
""".split()

# Predicate endings that also end many two-syllable nouns, so they require a multi-syllable stem.
LONG_STEM_ENDINGS = "면 한 할 된".split()

# Endings of a verb or adjective whose stem has contracted with 아 or 어, as in 느려요 and 돼서.
CONTRACTED_ENDINGS = "요 서 도".split()

# Common adverbs, conjunctions and determiners.
FUNCTION_WORDS = """
    가끔 가장 갑자기 거의 게다가 겨우 계속 그 그냥 그래도 그래서 그러나 그러면 그런데 그리고 근데 꼭
    꽤 너무 다 다시 더 도저히 드디어 또 또한 많이 매우 못 바로 벌써 별로 빨리 상당히 아주 아직 안
    여전히 왜 이 이미 이제 자꾸 자주 잘 전혀 정말 제대로 제발 조금 좀 진짜 천천히 특히 하지만 항상
    훨씬
""".split()

# A stem that occurs at least this often, but never with a particle, is not treated as a noun.
_USES_WITHOUT_PARTICLE = 20

# Tokens longer than this are not considered for splitting into two words.
_MAX_WORD_PAIR_LENGTH = 32

# Vowels and final consonants in Unicode Hangul syllable composition order.
_VOWELS = "ㅏㅐㅑㅒㅓㅔㅕㅖㅗㅘㅙㅚㅛㅜㅝㅞㅟㅠㅡㅢㅣ"
_FINAL_CONSONANTS = " ㄱㄲㄳㄴㄵㄶㄷㄹㄺㄻㄼㄽㄾㄿㅀㅁㅂㅄㅅㅆㅇㅈㅊㅋㅌㅍㅎ"


def korean_words(text: Column) -> Column:
    """Tokenize text into Hangul words and Latin words with an optional Hangul suffix (``GPS가``).

    Standalone jamo such as ㅠㅠ are ignored.
    """
    return matches(text, "[A-Za-z]+[가-힣]*|[가-힣]+")


def build_noun_lexicon(df: DataFrame, text: str) -> DataFrame:
    """Map each ``word`` in the corpus to its ``noun``, omitting words that contain no noun.

    Two words joined by a missing space map to the nouns of both, separated by a space.

    Each word is parsed as a noun or predicate stem plus an ending, and the parse whose stem has
    the most distinct forms is selected. Ties prefer a stem seen with a case particle, then the
    longest ending. A Latin word is a noun only if it is seen with a particle.
    """
    stem = col("stem")
    ending = col("ending")
    is_noun = col("is_noun")
    has_evidence = col("forms") > 1
    has_case = col("has_case")
    # Without evidence, a single syllable before 은 or 는 is more often a predicate than a noun.
    is_unlikely_noun = (
        is_noun & (length(stem) == 1) & (ending != "") & ~(has_evidence & has_case)
    )
    ranking_key = struct(
        "forms",
        has_evidence & has_case,
        ~(is_unlikely_noun | (ending == "ㄴ")),
        when(has_evidence, -length(ending)).otherwise(length(ending)),
        is_noun != (ending == "요"),
    )
    vocabulary = df.select(explode(korean_words(col(text))).alias("word")).groupBy(
        "word"
    )
    vocabulary = materialize(vocabulary.count())
    is_function_word = col("word").isin(FUNCTION_WORDS)
    best_parses = (
        _with_stem_stats(
            _generate_candidate_parses(vocabulary.filter(~is_function_word))
        )
        .groupBy("word")
        .agg(max_by(struct("*"), ranking_key).alias("best"))
        .select("best.*")
    )
    is_rare = (col("uses") < _USES_WITHOUT_PARTICLE) & ~stem.rlike(r"[A-Za-z]\z")
    noun = when(
        is_noun & (col("has_particle") | is_rare) & ~stem.isin(FUNCTION_WORDS), stem
    )
    words = best_parses.select(
        "word", noun.alias("noun"), has_evidence.alias("is_known")
    ).union(vocabulary.filter(is_function_word).select("word", lit(None), lit(True)))
    return _split_joined_words(materialize(words)).filter(col("noun") != "")


def extract_nouns(
    df: DataFrame, text: str, lexicon: DataFrame | None = None, keep_text: bool = True
) -> DataFrame:
    """Add a ``nouns`` array with the text's nouns in order, or null if the text is null.

    ``lexicon`` is the output of ``build_noun_lexicon``. If omitted, it is built from ``df``.
    See ``aggregate_tokens`` for ``keep_text``.
    """
    lexicon = broadcast_if_small(
        build_noun_lexicon(df, text) if lexicon is None else lexicon
    )
    nouns = collect_in_token_order(col("noun")).alias("nouns")
    nouns_df = aggregate_tokens(
        df, text, korean_words, lexicon, nouns, keep_text=keep_text
    )
    split_nouns = flatten(transform("nouns", lambda noun: split(noun, " ")))
    return nouns_df.withColumn("nouns", coalesce_empty_tokens(split_nouns, col(text)))


def _split_joined_words(words: DataFrame) -> DataFrame:
    """Return ``word`` and ``noun``, splitting unknown words into two known words where possible.

    The split with the longest first word is chosen. A bare noun followed by another noun is a
    compound and is not split. An ending that is also a word, such as 다, is treated as an ending.
    """
    word, split_pos, first_noun, second_noun = map(
        col, ("word", "cut", "first_noun", "second_noun")
    )
    pairs = (
        words.filter(~col("is_known") & length(word).between(2, _MAX_WORD_PAIR_LENGTH))
        .withColumn("cut", explode(sequence(lit(1), length(word) - 1)))
        .select(
            word,
            left(word, split_pos).alias("first"),
            substr(word, split_pos + 1).alias("second"),
        )
    )
    known_words = words.filter("is_known").select("word", "noun")
    for part in ("first", "second"):
        pairs = lookup_join(pairs, known_words.toDF(part, f"{part}_noun"), [part])
    is_compound = first_noun.eqNullSafe(col("first")) & second_noun.isNotNull()
    endings = (*CASE_PARTICLES, *PREDICATE_ENDINGS)
    best_splits = (
        pairs.filter(~is_compound & ~col("second").isin(*endings))
        .groupBy("word")
        .agg(max_by(concat_ws(" ", first_noun, second_noun), "first").alias("nouns"))
    )
    joined = words.join(best_splits, "word", "left")
    return joined.select("word", coalesce("nouns", "noun").alias("noun"))


def _generate_candidate_parses(vocabulary: DataFrame) -> DataFrame:
    """Return each word's phonologically valid parses as ``stem``, ``ending`` and ``is_noun``."""
    word, stem, ending, syllable = map(col, ("word", "stem", "ending", "syllable"))
    coda = substring(lit(_FINAL_CONSONANTS), syllable % len(_FINAL_CONSONANTS) + 1, 1)
    vowel = substring(
        lit(_VOWELS),
        (syllable / len(_FINAL_CONSONANTS)).cast("int") % len(_VOWELS) + 1,
        1,
    )
    is_invalid_noun = when(coda == " ", ending.rlike("^(?:[이은을과]$|으)")).otherwise(
        ending.isin("가", "와", "랑") | coda.isin(*"ㄶㅀㅆㅎ") | stem.endswith("없")
    )
    can_be_noun = ending.isin("", *CASE_PARTICLES, *OTHER_PARTICLES, *HADA_VERB_ENDINGS)
    can_be_noun &= syllable.isNull() | ~is_invalid_noun
    can_be_predicate = ending.isin(PREDICATE_ENDINGS)
    can_be_predicate |= ending.isin(LONG_STEM_ENDINGS) & (length(stem) > 1)
    is_contracted = (
        (coda == " ") & vowel.isin(*"ㅏㅐㅓㅕㅘㅙㅝ") & ending.isin(CONTRACTED_ENDINGS)
    )
    # Undo adnominal forms: vowel-final stems take ㄴ (느린), and ㅂ-final stems take 운 (쉬운).
    base_syllable = when(
        (ending == "") & (coda == "ㄴ"), syllable - _FINAL_CONSONANTS.index("ㄴ")
    ).when((ending == "운") & (coda == " "), syllable + _FINAL_CONSONANTS.index("ㅂ"))
    base_char = decode(unhex(F.hex(base_syllable + ord("가"))), "UTF-16BE")
    base_stem = concat(left(stem, length(stem) - 1), base_char)

    def build_parse(
        condition: Column, is_noun: bool, parse_stem: Column, parse_ending: Column
    ) -> Column:
        fields = {"is_noun": lit(is_noun), "stem": parse_stem, "ending": parse_ending}
        return when(
            condition, struct(*(field.alias(name) for name, field in fields.items()))
        )

    parses = array(
        build_parse(can_be_noun, True, stem, ending),
        build_parse(can_be_predicate | is_contracted, False, stem, ending),
        build_parse(base_syllable.isNotNull(), False, base_stem, lit("ㄴ")),
    )
    max_ending_length = least(length(word) - 1, lit(max(map(len, PREDICATE_ENDINGS))))
    last_syllable = F.ascii(right(stem, lit(1))) - ord("가")
    return (
        vocabulary.withColumn("cut", explode(sequence(lit(0), max_ending_length)))
        .withColumn("ending", right(word, col("cut")))
        .withColumn("stem", left(word, length(word) - col("cut")))
        .withColumn("syllable", when(last_syllable >= 0, last_syllable))
        .select(word, "count", inline(parses))
        .filter(stem.isNotNull())
    )


def _with_stem_stats(parses: DataFrame) -> DataFrame:
    """Add ``forms`` and ``uses`` counts and particle flags, computed per stem and word class."""
    # A stem has at most one parse per ending, which bounds the size of the collected lists.
    stem_stats = parses.groupBy("is_noun", "stem").agg(
        collect_list(struct("word", "ending")).alias("words"),
        count("*").alias("forms"),
        F.sum("count").alias("uses"),
        bool_or(col("is_noun") & col("ending").isin(CASE_PARTICLES)).alias("has_case"),
        bool_or(~col("ending").isin("", *HADA_VERB_ENDINGS)).alias("has_particle"),
    )
    return stem_stats.select("*", inline("words")).drop("words")
