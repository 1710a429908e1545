"""Quality rules for documents: length, repetition, and distance from the language's usual mix.

The last rule compares two histograms of a document, of its character classes and of
its language's common words, with those of all documents of that language, by the
Jensen-Shannon distance. Junk such as upper-case shouting, symbol noise or word lists
lies far from the usual mix. The histograms of short texts scatter, by the inverse square
root of their length, so the limits widen likewise. Everything is written in Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.corpus import SPACES, read_documents, whole_text, with_value, words_of
from coldline.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_CHARACTER_DISTANCE = 0.22
MAX_WORD_DISTANCE = 0.25
#: Texts of fewer words have wider limits: the limit just below that length, and its growth.
SHORT_WORDS = 100
SHORT_CHARACTER_DISTANCE = (0.22, 1.5)
SHORT_WORD_DISTANCE = (0.27, 1.0)
#: A language with fewer documents is no measure of what is usual in it.
MIN_REFERENCE_DOCUMENTS = 10
SYMBOLS = "[#*$%&|<>]"

#: Character classes of the histogram; what is in none of them counts as one more class.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r"\s", r"[.,;:!?'\"()-]", r"[#*$%&|<>{}\[\]=+/\\_~^@]")

#: The most frequent function words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "nicht", "ein"],
    "en": ["the", "of", "and", "to", "in", "is", "was", "that", "with", "for", "this", "from"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "pour"],
}


def repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in the text."""
    def windows(hashes):
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def covered(positions):
        return F.aggregate(
            F.sequence(F.lit(0), F.size(positions) - 1), F.lit(0),
            lambda sum_, k: sum_ + F.least(F.lit(width), F.coalesce(
                F.get(positions, k + 1) - F.get(positions, k), F.lit(width))))

    def repeats(ordered):
        again = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda k: F.coalesce(
            F.get(ordered, k)["hash"] == F.get(ordered, k - 1)["hash"], F.lit(False)) | F.coalesce(
            F.get(ordered, k)["hash"] == F.get(ordered, k + 1)["hash"], F.lit(False)))
        return with_value(F.array_sort(F.transform(again, lambda k: F.get(ordered, k)["at"])), covered)

    def judged(hashes):
        located = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            with_value(F.array_sort(located), repeats))

    return F.when(F.size(words) < width, 0).otherwise(with_value(
        with_value(F.transform(words, lambda w: F.xxhash64(w)), windows), judged))


def repeated_line_count(text: Column) -> Column:
    """Lines with a word on them that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return with_value(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def character_histogram(text: Column) -> Column:
    counts = [F.length(F.regexp_replace(text, _others(c), "")) for c in CHARACTER_CLASSES]
    return with_value(F.array(*counts), lambda found: F.concat(found, F.array(
        F.length(text) - F.aggregate(found, F.lit(0), lambda a, b: a + b))))


def _others(character_class: str) -> str:
    """A run of characters outside a class."""
    if character_class.startswith("["):
        return "[^" + character_class[1:] + "+"
    return f"[^{character_class}]+"


def common_word_histogram(text: Column, n_words: Column, language: Column) -> Column:
    """Counts of the language's common words, then of all other words."""
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    found = F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\p{L})(?:" + "|".join(every) + r")(?!\p{L})"),
                                 F.lit(0))
    lists = F.create_map(*[x for name, words in COMMON_WORDS.items()
                           for x in (F.lit(name), F.array(*map(F.lit, words)))])
    own = F.coalesce(F.element_at(lists, language), F.array(*map(F.lit, COMMON_WORDS["en"])))
    counts = with_value(found, lambda hits: F.transform(
        own, lambda w: F.size(hits) - F.size(F.array_remove(hits, w))))
    return with_value(counts, lambda c: F.concat(c, F.array(F.greatest(
        F.lit(0), n_words - F.aggregate(c, F.lit(0), lambda a, b: a + b)))))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Distance of two histograms of equal length, from 0 (alike) to 1; 0 if one is empty."""
    def share(counts):
        return with_value(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b),
                          lambda total: F.transform(counts, lambda c: F.try_divide(c, total)))

    def part(p, q):
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(share(left), share(right), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.coalesce(
        F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))))


def distance_limit(n_words: Column, limit: float, short: tuple[float, float]) -> Column:
    """The largest distance allowed to a text of ``n_words`` words."""
    start, growth = short
    scatter = F.pow(F.greatest(n_words, F.lit(1)), F.lit(-0.5)) - SHORT_WORDS ** -0.5
    return F.when(n_words < SHORT_WORDS, start + growth * scatter).otherwise(limit)


def quality_measures(documents: DataFrame) -> DataFrame:
    """Add each document's measures and its two histograms (``_chars`` and ``_common``)."""
    text = whole_text()
    return (documents.withColumn("_words", words_of(text))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, _others(SYMBOLS), "")).cast("long"),
                "n_dup_lines": repeated_line_count(text).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
                "_chars": character_histogram(text),
                "_common": common_word_histogram(text, F.size("_words"), F.col("lang"))})
            .drop("_words"))


def _total(column: str, n: int) -> Column:
    return F.array(*[F.sum(F.get(column, F.lit(i)).cast("double")) for i in range(n)])


def language_references(measured: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Summed histograms of all documents of each language that are long enough to judge.

    Languages with fewer than ``MIN_REFERENCE_DOCUMENTS`` such documents are left out.
    """
    return measured.where(F.col("n_words") >= min_words).groupBy(
        F.coalesce("lang", F.lit("")).alias("_lang")).agg(
        F.count("*").alias("_documents"),
        _total("_chars", len(CHARACTER_CLASSES) + 1).alias("_usual_chars"),
        _total("_common", len(COMMON_WORDS["en"]) + 1).alias("_usual_common")
    ).where(F.col("_documents") >= MIN_REFERENCE_DOCUMENTS).drop("_documents")


def quality_verdicts(measured: DataFrame, min_words: int = MIN_WORDS,
                     max_repeat_percent: int = MAX_REPEAT_PERCENT,
                     max_character_distance: float = MAX_CHARACTER_DISTANCE,
                     max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Replace the histograms of :func:`quality_measures` by their distances and the verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them in repeated 8-word windows. Documents also go when a histogram lies further from
    its language's than allowed; the two limits hold from ``SHORT_WORDS`` words on, and shorter
    documents have wider ones. Documents without a language are compared with each other, by
    the English word list. Documents of a language too rare to be compared with itself are held
    against the characters of all documents, and their words are not judged.

    The histograms are read twice, so write ``measured`` to storage first.
    """
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    n_words = F.col("n_words")
    all_chars = measured.where(F.col("n_words") >= min_words).select(
        _total("_chars", len(CHARACTER_CLASSES) + 1)).scalar()
    usual = (F.col("character_distance") <= distance_limit(
        n_words, max_character_distance, SHORT_CHARACTER_DISTANCE)) & (
        F.col("word_distance") <= distance_limit(n_words, max_word_distance, SHORT_WORD_DISTANCE))
    return (measured.withColumn("_lang", F.coalesce("lang", F.lit("")))
            .join(language_references(measured, min_words), "_lang", "left")
            .withColumn("_all_chars", all_chars)
            .withColumns({
                "character_distance": jensen_shannon_distance(F.col("_chars"), F.coalesce("_usual_chars", "_all_chars")),
                "word_distance": jensen_shannon_distance(F.col("_common"), F.col("_usual_common")),
                "base_failed": base_failed})
            .withColumn("kept", ~F.col("base_failed") & usual)
            .drop("_lang", "_chars", "_common", "_usual_chars", "_usual_common", "_all_chars"))


def quality_rules(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """All documents and columns, with their measures and whether each is ``kept``.

    Input columns named as a measure are replaced. A missing text counts as empty, and
    fails.
    """
    return quality_verdicts(materialize(spark, quality_measures(documents), "quality_measures"))


def corpus_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, without the texts."""
    measured = quality_measures(read_documents(spark, tables_dir)).drop("text", "source", "n_chars")
    return quality_verdicts(materialize(spark, measured, "quality_measures")).drop("lang")
