"""Text operators on the given tables, against labels kept from learning, SQL or the library itself."""

import os

import duckdb
import pytest
import tokenizers

from coldline.llm.benchmark_leaks import without_benchmark_leaks
from coldline.llm.language_id import corpus_languages, identify_languages
from coldline.llm.repeated_lines import REPEATED_LINES_SQL, corpus_repeated_lines, repeated_lines
from coldline.llm.token_counts import token_counts
from coldline.llm.toxicity import ClauseGrammar, corpus_toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


def test_toxicity_of_labelled_documents_kept_from_learning(spark, tables):
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    rows = corpus_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert sum(r.toxic for r in rows) > 50
    # Some labelled texts hold no word that tells them from others.
    assert hits >= 0.85 * sum(r.toxic for r in rows) and hits >= 0.95 * sum(r.predicted for r in rows)


@pytest.mark.parametrize("text, patterns", [
    ("I am killing you", ["threat"]), ("I will murder you", ["threat"]), ("Don't kill you", []), ("kill the lights", []),
    ("said" + " so" * 300 + " haddock", ["reported insult"]), ("it isn't a haddock", ["negated insult"]),
    ("haddock, haddock you", ["insult", "aimed insult"]), ("shaddock haddocks", []), ("", [])])
def test_clauses_are_read_whole(text, patterns):
    # Invented sentences; the insult is a fish.
    assert list(ClauseGrammar([("haddock", False)]).patterns(text)) == patterns


def test_languages_of_documents_kept_from_learning(spark, tables):
    truth = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    rows = corpus_languages(spark, tables).where("held_out and lang_pred <> 'und'").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_texts_without_letters_and_tables_without_labels(spark):
    docs = spark.createDataFrame([(1, "½ ² 12"), (2, "some words here"), (3, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string, lang string")
    one = spark.createDataFrame([("some other words", "en")], "text string, lang string")
    assert {r.lang_pred for r in identify_languages(spark, docs, none).collect()} == {"und"}
    assert {r.doc_id: r.lang_pred for r in identify_languages(spark, docs, one).collect()} == {1: "und", 2: "en", 3: "und"}
    assert identify_languages(spark, docs.limit(0), none).count() == 0


def test_token_counts_equal_the_library_and_are_kept(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, "Fish & chips", "x<|endoftext|>y", " " * 1_000_000, "\n" * 300_000, "quay " * 300_000, "é ½ 魚"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, "Fish & chips")], "doc_id long, text string")
    library = tokenizers.Tokenizer.from_file(path)
    expected = sorted((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                      for i, t in [*enumerate(texts), (0, "Fish & chips")])
    cache = os.path.join(scratch, "cache")
    for kept in (7, 7):
        found = token_counts(spark, docs, path, cache).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
        assert all(r.over_limit == (r.n_tokens > 1024) for r in found) and spark.read.parquet(cache).count() == kept


def test_shared_lines_match_sql(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert sorted(tuple(r) for r in corpus_repeated_lines(spark, folder).collect()) == sorted(con.execute(REPEATED_LINES_SQL).fetchall())


def test_columns_named_like_results_or_helpers(spark):
    docs = spark.createDataFrame([(1, "a line of some length\nown", 5, 6)], "doc_id long, text string, n_lines long, _id long")
    assert [(r.n_lines, r._id) for r in repeated_lines(docs).collect()] == [(2, 6)]
    items = spark.createDataFrame([(1, "something else altogether, long enough to be looked for")], "item_id long, text string")
    assert without_benchmark_leaks(spark, docs, items).count() == 1
