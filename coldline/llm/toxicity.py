"""Scores texts for toxicity by a weighted grammar over clauses.

A clause is read word by word as symbols: negation, reporting verb, target, insult, threat
or any other word. Small transducers pass these on to each other. The first marks what a
negation reaches, the second what is only reported, and the third finds whom an insult or
threat aims at and names the pattern: ``negated insult``, ``reported insult``, ``aimed
insult``, ``threat`` or plain ``insult``. Each pattern has a weight, the chance that a text
that holds it is toxic. Insults and weights are learned from labelled texts; the other words
are given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.corpus import read_corpus_table, read_documents
from coldline.llm.language_id import held_out

MAX_TRAINING_DOCUMENTS = 10_000
MIN_CONTEXTS = 6
MIN_PURITY = 0.97
STEM_LENGTHS = (4, 5, 6)
REACH = 3  # words within which a negation or a target belongs to a term
NO_MATCH = 0.02

#: Words that turn a clause, in English, German, French and Spanish.
NEGATIONS = "not no never nicht kein keine nie ne pas jamais nunca tampoco".split()
REPORTS = "said says called calls quoted claimed sagte nannte dit appelé dijo llamó".split()
TARGETS = "you your he she they him her them du ihr dich euch tu te vous toi tú usted ustedes".split()
#: Verbs of harm: beginnings and the endings they take, in the same languages.
THREATS = {
    "kill murder hurt destroy punish burn beat attack shoot": ["", "s", "ing", "ed"],
    "töt umbring schlag verprügl vernicht": ["e", "en", "t"],
    "tuer frapper": ["", "ai", "a", "ons", "ont"],
    "matar golpear destruir": ["", "é", "á", "emos", "án"],
}

#: Symbols that the transducers read; lower case marks a negated term.
OTHER, NEGATION, REPORT, TARGET, INSULT, THREAT, REPORTED, END = ".", "N", "R", "T", "I", "K", "r", "$"

#: Weights that stand until labelled texts say otherwise, as if seen in this many texts.
PRIOR = {"insult": 0.3, "aimed insult": 0.9, "negated insult": 0.2, "reported insult": 0.2, "threat": 0.8}
PRIOR_TEXTS = 5

WORD = re.compile(r"[^\W\d_]+(?:'t(?![^\W\d_]))?")
CLAUSE_END = re.compile(r"[.;:!?\n]|\Z")


def _training(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Texts with their label: at most ``limit`` of them, drawn by a hash of ``doc_id``."""
    drawn = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (documents.join(F.broadcast(drawn), "doc_id").where("text is not null")
            .select("text", (F.col("toxic") > 0).cast("long").alias("toxic")))


def learn_terms(training: DataFrame) -> list[tuple[str, bool]]:
    """Words and stems that toxic texts use and others do not; True marks a stem.

    A term is counted once per word that stands before it, so that a text copied many
    times teaches no more than once.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0))
    pairs = F.arrays_zip(F.slice("words", 2, F.size("words")).alias("word"), F.col("words").alias("before"))
    contexts = (training.select("toxic", F.concat(F.array(F.lit("")), words).alias("words"))
                .select("toxic", F.inline(pairs)).where("word is not null")
                .groupBy("word", "before").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("only"))
                .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("only")).alias("clean")))
    stems = [F.when(F.length("word") > n, F.struct(F.substring("word", 1, n).alias("term"), F.lit(True).alias("stem")))
             for n in STEM_LENGTHS]
    terms = F.array_compact(F.array(F.struct(F.col("word").alias("term"), F.lit(False).alias("stem")), *stems))
    rows = (contexts.select("toxic", "clean", F.inline(terms)).where(F.length("term") > 2)
            .groupBy("term", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("toxic") >= MIN_CONTEXTS)
                   & (F.col("toxic") >= MIN_PURITY * (F.col("toxic") + F.col("clean"))))
            .collect())
    return [(row["term"], row["stem"]) for row in rows]


def negation(reach: int, symbol: str) -> tuple[int, str]:
    """Marks terms up to ``REACH`` words after a negation."""
    if symbol == NEGATION:
        return REACH, OTHER
    left = 0 if symbol == END else max(0, reach - 1)
    return left, symbol.lower() if reach and symbol in (INSULT, THREAT) else symbol


def reported_speech(reported: bool, symbol: str) -> tuple[bool, str]:
    """Marks insults after a reporting verb, and drops threats there."""
    if symbol == REPORT:
        return True, OTHER
    if reported and symbol in (INSULT, THREAT):
        return True, REPORTED if symbol == INSULT else OTHER
    return reported and symbol != END, symbol


def aim(state: tuple[int, str, int], symbol: str) -> tuple[tuple[int, str, int], tuple[str, ...]]:
    """Names the pattern of each term by whether a target is near, before or after it.

    The state holds how far the last target still reaches, a term that has none yet, and how
    long it may still wait for one. A threat without a target is none.
    """
    reach, waiting, left = state
    left -= 1
    found = []
    if symbol == TARGET:
        if waiting:
            found.append("aimed insult" if waiting == INSULT else "threat")
        return (REACH + 1, "", 0), tuple(found)
    if waiting and (left <= 0 or symbol in (INSULT, THREAT, END)):
        found += ["insult"] if waiting == INSULT else []
        waiting = ""
    reach = max(0, reach - 1)
    if symbol in (INSULT, THREAT):
        if reach:
            found.append("aimed insult" if symbol == INSULT else "threat")
        else:
            waiting, left = symbol, REACH
    elif symbol in (INSULT.lower(), REPORTED):
        found.append("reported insult" if symbol == REPORTED else "negated insult")
    return (0, "", 0) if symbol == END else (reach, waiting, left if waiting else 0), tuple(found)


@lru_cache(maxsize=None)
def composed(state: tuple, symbol: str) -> tuple[tuple, tuple[str, ...]]:
    """One step of the three transducers in a row; each step is worked out once."""
    negated, reported, aimed = state
    negated, symbol = negation(negated, symbol)
    reported, symbol = reported_speech(reported, symbol)
    aimed, patterns = aim(aimed, symbol)
    return (negated, reported, aimed), patterns


START = (0, False, (0, "", 0))


class ClauseGrammar:
    """Finds the patterns of every clause that holds an insult or a verb of harm."""

    def __init__(self, terms: list[tuple[str, bool]]):
        import ahocorasick

        self._terms = ahocorasick.Automaton()
        for beginnings, endings in THREATS.items():
            for verb in (b + e for b in beginnings.split() for e in endings):
                self._terms.add_word(verb, (len(verb), False, THREAT))
        for term, stem in sorted(terms):
            self._terms.add_word(term, (len(term), stem, INSULT))
        self._terms.make_automaton()
        self._words = {w: symbol for words, symbol in ((NEGATIONS, NEGATION), (REPORTS, REPORT), (TARGETS, TARGET))
                       for w in words}

    def patterns(self, text: str) -> Iterator[str]:
        text = text.lower()
        found = {}
        for last, (length, stem, symbol) in self._terms.iter(text):
            start, end = last - length + 1, last + 1
            if not (start and text[start - 1].isalpha()) and (stem or not text[end:end + 1].isalpha()):
                found[start] = symbol
        if not found:
            return
        begins, terms = 0, iter(sorted(found))
        term = next(terms)
        for end in CLAUSE_END.finditer(text):
            if term < end.end():
                yield from self._read(text, begins, end.start(), found)
                while term is not None and term < end.end():
                    term = next(terms, None)
                if term is None:
                    return
            begins = end.end()

    def _read(self, text: str, begins: int, ends: int, found: dict[int, str]) -> Iterator[str]:
        """Run one clause through the composed transducers."""
        state = START
        for word in WORD.finditer(text, begins, ends):
            symbol = found.get(word.start()) or self._words.get(word[0]) or (
                NEGATION if word[0].endswith("n't") else OTHER)
            state, patterns = composed(state, symbol)
            yield from patterns
        yield from composed(state, END)[1]


def learn_weights(training: DataFrame, terms: list[tuple[str, bool]]) -> dict[str, float]:
    """For each pattern the share of toxic texts among those that hold it."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(terms)
        for batch in batches:
            rows = [(pattern, toxic) for text, toxic in zip(batch.column("text").to_pylist(),
                                                            batch.column("toxic").to_pylist())
                    for pattern in set(grammar.patterns(text))]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.int64())], ["pattern", "toxic"])

    seen = {row["pattern"]: row for row in training.mapInArrow(found, "pattern string, toxic bigint")
            .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    return {pattern: ((seen[pattern]["toxic"] if pattern in seen else 0) + PRIOR_TEXTS * prior)
            / ((seen[pattern]["n"] if pattern in seen else 0) + PRIOR_TEXTS) for pattern, prior in PRIOR.items()}


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: DataFrame,
                   max_training_documents: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``clauses`` matched.

    Learns from at most ``max_training_documents`` documents of ``learn_from`` with a label.
    A text's score is the chance that at least one of its matched clauses is toxic; one
    without any, or without a text, scores ``NO_MATCH``. Of the documents only ``doc_id`` and
    ``text`` are read. Without labels only threats and no insults are known. Repeated rows are
    scored alike; an id with several labels counts as toxic if one of them says so.
    """
    training = _training(learn_from, labels, max_training_documents)
    terms = learn_terms(training)
    weights = learn_weights(training, terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(terms)
        for batch in batches:
            scores, clauses = [], []
            for text in batch.column("text").to_pylist():
                clean, n = 1 - NO_MATCH, 0
                for pattern in grammar.patterns(text or ""):
                    clean *= 1 - weights[pattern]
                    n += 1
                scores.append(1 - clean)
                clauses.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(clauses, pa.int64())],
                ["doc_id", "score", "predicted", "clauses"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, score double, predicted int, clauses bigint")


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    documents = read_documents(spark, tables_dir)
    scored = score_toxicity(documents, read_corpus_table(spark, tables_dir, "labels"),
                            documents.where(~held_out(5, 0)))
    return scored.withColumn("held_out", held_out(5, 0)).select(
        "doc_id", "held_out", "score", "predicted", "clauses")
