"""Procedure (SOP) retrieval: corpus index, keyword search, snippets.

Search is substring-based: a query term scores every occurrence inside a
document, including inside longer words. A term has only word characters, so
each occurrence lies within one word. Documents are therefore reduced to counts
of their words, terms are matched with the distinct words of all documents
(found through the term's first three characters). Questions and documents are
then compared block by block, and only the best documents of a question leave
a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldline.functions.codes import strip_ws
from coldline.session import materialize

TERM_PATTERN = r"[\p{L}\p{N}_]+"
MIN_TERM_LENGTH = 3
TOP_K = 3
SNIPPET_CHARS, SNIPPET_LEAD = 320, 160
TITLE_CHARS = 80


def is_indexed(path: Column, body: Column) -> Column:
    """Markdown or text files with content, except a top-level README."""
    lower = F.lower(path)
    top_readme = ~path.contains("/") & (lower == "readme.md")
    return lower.rlike(r"\.(md|txt)$") & ~top_readme & (strip_ws(body) != "")


def _file_stem(path: Column) -> Column:
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.when(name.rlike(r".\.[^.]*$"), F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)


def title(path: Column, body: Column) -> Column:
    """First non-blank line ('#' heading marks removed), else a name from the path."""
    lines = F.transform(F.split(body, r"\r\n|\r|\n"), lambda l: strip_ws(l))
    first = F.get(F.filter(lines, lambda l: l != ""), 0)
    fallback = F.initcap(F.regexp_replace(_file_stem(path), "-", " "))
    heading = strip_ws(F.regexp_replace(first, "^#+", ""))
    return (F.when(first.isNull(), fallback)
            .when(first.startswith("#"), F.when(heading != "", heading).otherwise(fallback))
            .otherwise(F.substring(first, 1, TITLE_CHARS)))


def indexed_documents(docs: DataFrame) -> DataFrame:
    return docs.where(is_indexed(F.col("path"), F.col("body")))


def sop_index(docs: DataFrame) -> DataFrame:
    """Every indexed document with its title and UTF-8 size."""
    return indexed_documents(docs).select(
        "path", title(F.col("path"), F.col("body")).alias("title"),
        F.octet_length("body").cast("long").alias("size_bytes"))


def document_changes(earlier: DataFrame, docs: DataFrame) -> DataFrame:
    """Procedures whose title or size differs between two scans of the folder.

    File times are told but decide nothing. Only titles and sizes are shuffled, not texts.
    """
    def scan(df: DataFrame, prefix: str, modified_at: str) -> DataFrame:
        body = F.col("body")
        return indexed_documents(df).select(
            "path", F.col("modified_at").alias(modified_at), title(F.col("path"), body).alias(f"{prefix}_title"),
            F.octet_length(body).cast("long").alias(f"{prefix}_size_bytes"))

    return (scan(docs, "new", "modified_at").join(scan(earlier, "old", "old_modified_at"), "path")
            .where((F.col("old_title") != F.col("new_title")) | (F.col("old_size_bytes") != F.col("new_size_bytes")))
            .select("path", "modified_at", "old_modified_at", "old_title", "new_title", "old_size_bytes",
                    "new_size_bytes"))


def _query_terms(question: Column) -> Column:
    return F.filter(F.regexp_extract_all(F.lower(question), F.lit(TERM_PATTERN), 0),
                    lambda t: F.length(t) >= MIN_TERM_LENGTH)


def _asked(questions: DataFrame) -> DataFrame:
    """(question_id, question) of non-blank questions."""
    return (questions.where(F.col("question").isNotNull() & (strip_ws(F.col("question")) != ""))
            .select("question_id", "question"))


def query_terms(questions: DataFrame) -> DataFrame:
    """(question_id, terms): the terms of non-blank questions in query order."""
    return _asked(questions).select("question_id", _query_terms(F.col("question")).alias("terms"))


# Every overlapping run of three characters, found in one regular-expression pass.
TRIGRAM_PATTERN = r"(?s)(?=(.{3}))"
# Terms of documents, and of questions, that one task compares at a time.
BLOCK_TERMS = 4_000_000
VECTOR = "array<struct<term: string, weight: double>>"


def word_counts(docs: DataFrame) -> DataFrame:
    """(path, chars, term, n): how often each word of three characters or more is in a document.

    ``chars`` is the length of the document's body. Only the texts are shuffled, not their words.
    """
    return (docs.repartition("path").select(
        "path", F.greatest(F.length("body"), F.lit(1)).alias("chars"),
        F.explode(F.regexp_extract_all(F.lower("body"), F.lit(TERM_PATTERN), 0)).alias("term"))
        .where(F.length("term") >= MIN_TERM_LENGTH)
        .groupBy("path", "chars", "term").agg(F.count(F.lit(1)).alias("n")))


def words_holding(terms: DataFrame, words: DataFrame) -> DataFrame:
    """(term, word, each): non-overlapping occurrences of each term in each word that has it."""
    word, term = F.col("word"), F.col("term")
    by_trigram = words.select("word").distinct().select("word", F.explode(F.array_distinct(
        F.regexp_extract_all(word, F.lit(TRIGRAM_PATTERN), 1))).alias("trigram"))
    each = ((F.length(word) - F.length(F.replace(word, term, F.lit("")))) / F.length(term)).cast("long")
    return (terms.select("term").distinct().withColumn("trigram", F.substring("term", 1, 3))
            .join(by_trigram, "trigram").select("term", "word", each.alias("each")).where("each > 0"))


def contenders(wanted: DataFrame, postings: DataFrame, top_k: int) -> DataFrame:
    """(query, path) pairs that may reach the ``top_k`` best; all others are proven not to.

    A document's score for a query is the sum over terms of ``times`` (from ``wanted``) and
    ``weight`` (from ``postings``), both positive. If a term alone gives ``top_k`` documents a
    score of ``s``, no document below ``s`` gets in. One that reaches ``s`` with m terms has
    ``s / m`` from at least one of them. The same holds for groups of documents that are given
    the highest weights of their members.
    """
    weight = F.col("weight")
    kth = (postings.select("term", "weight")
           .withColumn("place", F.row_number().over(Window.partitionBy("term").orderBy(F.desc("weight"))))
           .where(F.col("place") <= top_k).groupBy("term")
           .agg(F.min(F.when(F.col("place") == top_k, weight)).alias("kth")))
    found = wanted.join(kth, "term")
    # A little is allowed for rounding.
    enough = found.groupBy("query").agg(
        (F.max(F.coalesce("kth", F.lit(0.0)) * F.col("times")) / F.count("*") * (1 - 1e-9)).alias("enough"))
    return (found.join(enough, "query").select("query", "term", "times", "enough").join(postings, "term")
            .where(weight * F.col("times") >= F.col("enough")).select("query", "path").distinct())


def _best_of_block(top_k: int, decimals: int | None):
    """A function that finds the ``top_k`` best documents of one block for each query of one block."""
    def best(queries: pa.Table, documents: pa.Table) -> pa.Table:
        # In order of path, as that decides between equal scores.
        documents = documents.take(pc.sort_indices(documents["path"]))
        asked, texts = (t["vector"].combine_chunks() for t in (queries, documents))
        terms = pc.unique(asked.flatten().field("term"))
        size = len(documents)

        def numbered(vectors):
            """Row, term number and weight of each entry whose term is asked for."""
            entries = vectors.flatten()
            number = pc.fill_null(pc.index_in(entries.field("term"), value_set=terms), -1).to_numpy()
            row = np.repeat(np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy())
            known = number >= 0
            return row[known], number[known], entries.field("weight").to_numpy()[known]

        # The index: documents and weights in order of term.
        row, term, weight = numbered(texts)
        order = np.argsort(term, kind="stable")
        row, term, weight = row[order], term[order], weight[order]
        ends = np.searchsorted(term, np.arange(len(terms) + 1))
        # Terms of at least a quarter of the documents are kept as whole lines of a matrix.
        common = np.flatnonzero(np.diff(ends) * 4 >= max(size, 1))
        line = np.full(len(terms), -1)
        line[common] = np.arange(len(common))
        matrix = np.zeros((len(common), size))
        inside = line[term] >= 0
        matrix[line[term[inside]], row[inside]] = weight[inside]

        query, wanted, times = numbered(asked)
        starts = np.searchsorted(query, np.arange(len(queries) + 1))
        divisor, query_divisor = (t["divisor"].to_numpy() for t in (documents, queries))
        found = []
        step = max(1, 4_000_000 // max(size, 1))
        for first in range(0, len(queries), step):
            last = min(first + step, len(queries))
            part = slice(starts[first], starts[last])
            whole = line[wanted[part]] >= 0
            weights = np.zeros((last - first, len(common)))
            weights[query[part][whole] - first, line[wanted[part][whole]]] = times[part][whole]
            scores = weights @ matrix
            for i in range(first, last):
                score = scores[i - first]
                rare = [(ends[t], ends[t + 1], x) for t, x in zip(wanted[starts[i]:starts[i + 1]],
                                                                times[starts[i]:starts[i + 1]])
                        if line[t] < 0 and ends[t] < ends[t + 1]]
                for a, b, x in rare:
                    score[row[a:b]] += weight[a:b] * x
                score /= divisor * query_divisor[i]
                if decimals is not None:
                    score = np.round(score, decimals)
                least = np.partition(score, -top_k)[-top_k] if size > top_k else 0.0
                top = np.flatnonzero((score >= least) & (score > 0))
                top = top[np.argsort(-score[top], kind="stable")][:top_k]
                found.append((np.full(len(top), i), top, score[top]))
        which, at, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"query": queries["query"].take(pa.array(which, "int64")),
                         "path": documents["path"].take(pa.array(at, "int64")), "score": pa.array(score, "float64")})
    return best


def best_documents(queries: DataFrame, documents: DataFrame, top_k: int, decimals: int | None = None) -> DataFrame:
    """(query, rank, path, score): the ``top_k`` documents of highest score, then lowest path, per query.

    Both tables have a ``vector`` of terms and weights and its ``divisor``; a score is the product
    of the two vectors over both divisors. Long questions share terms with nearly every document,
    so pairs are never rows: a task compares a block of queries with a block of documents and
    returns the best of each query. Queries only go to blocks that may hold one of their best.
    Both tables are read several times and should be stored. With ``decimals``, scores are rounded
    before they are ranked, so that equal texts tie although sums of fractions depend on their order.
    """
    def blocks(df: DataFrame) -> int:
        return 1 + (df.agg(F.sum(F.size("vector"))).first()[0] or 0) // BLOCK_TERMS

    n_query, n_document = blocks(queries), blocks(documents)
    placed = documents.withColumn("block", F.pmod(F.xxhash64("path"), F.lit(n_document)).cast("int"))
    highest = (placed.select("block", "divisor", F.inline("vector")).groupBy("term", F.col("block").alias("path"))
               .agg(F.max(F.col("weight") / F.col("divisor")).alias("weight")))
    wanted = queries.select("query", F.inline("vector")).withColumnRenamed("weight", "times")
    asked = (contenders(wanted, highest, top_k).withColumnRenamed("path", "block").join(queries, "query")
             .withColumn("part", F.pmod(F.xxhash64("query"), F.lit(n_query)).cast("int")))
    copies = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_query - 1))))
    best = (asked.groupBy("part", "block").cogroup(copies.groupBy("part", "block"))
            .applyInArrow(_best_of_block(top_k, decimals), "query long, path string, score double"))
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("path"))
    return (best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_k)
            .select("query", "rank", "path", "score"))


def _vectors(weights: DataFrame, divisor: Column, *key: str) -> DataFrame:
    """One row per key with its vector, from rows of ``term`` and ``weight``."""
    return weights.groupBy(*key).agg(divisor.cast("double").alias("divisor"), F.collect_list(
        F.struct("term", F.col("weight").cast("double").alias("weight"))).cast(VECTOR).alias("vector"))


def sop_naive_search(docs: DataFrame, questions: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Top documents per question by term-hit density (hits per body character).

    Questions with the same terms are answered once. Their terms are replaced by the words that
    hold them. The word counts of the documents are written to the shared folder, as several
    steps read them.
    """
    spark = docs.sparkSession
    # One string, which is smaller than a list: terms hold no blanks.
    asked = (query_terms(questions).where(F.size("terms") > 0)
             .withColumn("terms", F.array_join(F.array_sort("terms"), " ")))
    queries = asked.groupBy("terms").agg(F.min("question_id").alias("query"))
    documents = materialize(spark, _vectors(
        word_counts(indexed_documents(docs).select("path", "body")).withColumnRenamed("n", "weight"),
        F.first("chars"), "path", "chars").drop("chars"), "procedure_words")
    wanted = (queries.select("query", F.explode(F.split("terms", " ")).alias("term"))
              .groupBy("query", "term").agg(F.count(F.lit(1)).alias("times")))
    holding = words_holding(wanted, documents.select(F.explode("vector.term").alias("word")))
    weights = (wanted.join(holding, "term").groupBy("query", F.col("word").alias("term"))
               .agg(F.sum(F.col("times") * F.col("each")).alias("weight")))
    ranked = best_documents(materialize(spark, _vectors(weights, F.lit(1), "query"), "question_words"),
                            documents, top_k)
    return (asked.join(queries, "terms").join(ranked, "query")
            .select("question_id", "rank", "path", F.round("score", 4).alias("score")))


# Hash values that paths are told apart by, before texts are shuffled.
PATH_HASHES = 2**18


def bodies_of(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """(path, body) of the indexed documents that ``hits`` name, and of few others.

    Texts are large and mostly not hit, so they are dropped where they are read, before any
    shuffle. Every task gets the hash values of the paths that are hit: at most ``PATH_HASHES``
    numbers however many hits there are.
    """
    hashed = F.pmod(F.xxhash64("path"), F.lit(PATH_HASHES)).alias("hashed")
    return (indexed_documents(docs).select("path", "body", hashed)
            .join(F.broadcast(hits.select(hashed).distinct()), "hashed", "left_semi").drop("hashed"))


def sop_snippets(docs: DataFrame, questions: DataFrame, hits: DataFrame) -> DataFrame:
    """A 320-character snippet of each hit, centred on the first query term found.

    The hits are written to the shared folder, as two steps read them. Questions are joined as
    texts, which are smaller than lists of their terms.
    """
    hits = materialize(docs.sparkSession, hits.select("question_id", "rank", "path"), "search_hits")
    rows = (hits.join(_asked(questions), "question_id").join(bodies_of(docs, hits), "path")
            .withColumn("_t", _query_terms(F.col("question"))))
    lb = F.lower(F.col("body"))
    found = F.filter(F.transform(F.col("_t"), lambda t: F.position(t, lb)), lambda p: p > 0)
    start = F.coalesce(F.greatest(F.get(found, 0) - 1 - SNIPPET_LEAD, F.lit(0)), F.lit(0))
    raw = F.substring(F.col("body"), start + 1, SNIPPET_CHARS)
    text = strip_ws(F.regexp_replace(raw, r"(?U)\s+", " "))
    more = F.length("body") > start + SNIPPET_CHARS
    return rows.select("question_id", "rank", "path",
                       F.when(more, F.concat(text, F.lit("..."))).otherwise(text).alias("snippet"))


def sop_search_snippets(docs: DataFrame, questions: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """The snippets of every question's search hits.

    Each different text is searched, and its snippets cut, once for all questions that ask it.
    """
    asked = _asked(questions)
    once = materialize(docs.sparkSession, asked.groupBy("question").agg(F.min("question_id").alias("question_id")),
                       "different_questions")
    snippets = sop_snippets(docs, once, sop_naive_search(docs, once, top_k))
    return (asked.join(once.join(snippets, "question_id").drop("question_id"), "question")
            .select("question_id", "rank", "path", "snippet"))


SOP_INDEX_SQL = r"""
WITH d AS (SELECT * FROM sop_documents
           WHERE regexp_matches(lower(path), '\.(md|txt)$')
             AND NOT (position('/' IN path) = 0 AND lower(path) = 'readme.md')
             AND regexp_replace(body, '^\s+|\s+$', '', 'g') <> ''),
l AS (SELECT path, body,
             list_filter(list_transform(string_split_regex(body, '\r\n|\r|\n'),
                                        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                         lambda x: x <> '')[1] AS first,
             regexp_extract(path, '([^/]*)$', 1) AS fname
      FROM d),
f AS (SELECT *, array_to_string(list_transform(string_split(replace(
             CASE WHEN regexp_matches(fname, '.\.[^.]*$') THEN regexp_replace(fname, '\.[^.]*$', '')
                  ELSE fname END, '-', ' '), ' '),
             lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS fallback,
             regexp_replace(regexp_replace(first, '^#+', ''), '^\s+|\s+$', '', 'g') AS heading
      FROM l)
SELECT path,
       CASE WHEN first IS NULL THEN fallback
            WHEN starts_with(first, '#') THEN CASE WHEN heading <> '' THEN heading ELSE fallback END
            ELSE substr(first, 1, 80) END AS title,
       CAST(octet_length(encode(body)) AS BIGINT) AS size_bytes
FROM f
"""

DOCUMENT_CHANGES_SQL = f"""
SELECT n.path, m.modified_at, e.modified_at AS old_modified_at, o.title AS old_title, n.title AS new_title,
       o.size_bytes AS old_size_bytes, n.size_bytes AS new_size_bytes
FROM ({SOP_INDEX_SQL}) n JOIN ({SOP_INDEX_SQL.replace("FROM sop_documents", "FROM sop_documents_earlier")}) o ON o.path = n.path
JOIN sop_documents m ON m.path = n.path JOIN sop_documents_earlier e ON e.path = n.path
WHERE o.title <> n.title OR o.size_bytes <> n.size_bytes
"""

_INDEXED_DOCS_SQL = r"""
d AS (SELECT path, body, lower(body) AS lb FROM sop_documents
      WHERE regexp_matches(lower(path), '\.(md|txt)$')
        AND NOT (position('/' IN path) = 0 AND lower(path) = 'readme.md')
        AND regexp_replace(body, '^\s+|\s+$', '', 'g') <> ''),
q AS (SELECT question_id, question, unnest(list_filter(
             regexp_extract_all(lower(question), '[\p{L}\p{N}_]+'), lambda t: length(t) >= 3)) AS term,
             generate_subscripts(list_filter(
             regexp_extract_all(lower(question), '[\p{L}\p{N}_]+'), lambda t: length(t) >= 3), 1) AS pos
      FROM questions
      WHERE question IS NOT NULL AND regexp_replace(question, '^\s+|\s+$', '', 'g') <> '')"""

SOP_NAIVE_SEARCH_SQL = r"""
WITH {docs},
s AS (SELECT q.question_id, d.path,
             sum((length(d.lb) - length(replace(d.lb, q.term, ''))) // length(q.term))
                 / greatest(length(any_value(d.body)), 1) AS score
      FROM q, d GROUP BY q.question_id, d.path),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, path) AS rank
      FROM s WHERE score > 0)
SELECT question_id, CAST(rank AS INTEGER) AS rank, path, round(score, 4) AS score
FROM r WHERE rank <= 3
""".replace("{docs}", _INDEXED_DOCS_SQL.strip())

SOP_SNIPPETS_SQL = r"""
WITH {docs},
s AS (SELECT q.question_id, d.path,
             sum((length(d.lb) - length(replace(d.lb, q.term, ''))) // length(q.term))
                 / greatest(length(any_value(d.body)), 1) AS score
      FROM q, d GROUP BY q.question_id, d.path),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, path) AS rank
      FROM s WHERE score > 0),
h AS (SELECT * FROM r WHERE rank <= 3),
f AS (SELECT h.question_id, h.rank, h.path,
             coalesce(greatest(arg_min(instr(d.lb, q.term), q.pos) FILTER (WHERE instr(d.lb, q.term) > 0)
                               - 1 - 160, 0), 0) AS start
      FROM h JOIN d ON d.path = h.path JOIN q ON q.question_id = h.question_id
      GROUP BY h.question_id, h.rank, h.path)
SELECT f.question_id, CAST(f.rank AS INTEGER) AS rank, f.path,
       regexp_replace(regexp_replace(substr(d.body, f.start + 1, 320), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')
         || CASE WHEN length(d.body) > f.start + 320 THEN '...' ELSE '' END AS snippet
FROM f JOIN d ON d.path = f.path
""".replace("{docs}", _INDEXED_DOCS_SQL.strip())


# TF-IDF retrieval. Tokens are runs of two or more word characters, lower-cased,
# with English stop words (Spark's default list) removed; terms are single tokens
# and adjacent-token bigrams. Weights are tf * idf with idf = ln((1 + n) / (1 + df)) + 1
# over the n indexed documents; terms in more than the share ``max_df`` of them are dropped, by default none.
# Vectors are L2-normalised, so the score is the cosine of document and query.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def _terms(text: Column) -> Column:
    from pyspark.ml.feature import StopWordsRemover
    stop = StopWordsRemover.loadDefaultStopWords("english")
    toks = F.filter(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
                    lambda t: ~t.isin(stop))
    return toks


def _with_terms(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, term, tf) rows of unigrams and bigrams."""
    toks = df.select(key, _terms(F.col(text)).alias("_t"))
    n = F.size("_t")
    bigrams = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                          lambda i: F.concat_ws(" ", F.element_at(F.col("_t"), i),
                                                F.element_at(F.col("_t"), i + 1)))
    grams = F.concat(F.col("_t"), F.when(n >= 2, bigrams).otherwise(F.array().cast("array<string>")))
    return (toks.select(key, F.explode(grams).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def sop_tfidf_search(docs: DataFrame, questions: DataFrame, top_k: int = TOP_K,
                     max_df: float = 1.0) -> DataFrame:
    """Top documents per question by TF-IDF cosine similarity.

    Questions of the same text are answered once (see :func:`best_documents`). The weights of
    the documents are written to the shared folder, as several steps read them. Only documents
    count in the idf, not questions.
    """
    spark = docs.sparkSession
    indexed = indexed_documents(docs).select("path", "body")
    doc_tf = _with_terms(indexed.repartition("path"), "path", "body")
    n = indexed.count()
    vocab = materialize(spark, doc_tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
                        .where(F.col("df") <= F.lit(max_df) * n)
                        .select("term", (F.log((1 + F.lit(n)) / (1 + F.col("df"))) + 1).alias("idf")),
                        "procedure_terms")

    def weighted(tf: DataFrame, key: str) -> DataFrame:
        weights = tf.join(vocab, "term").select(key, "term", (F.col("tf") * F.col("idf")).alias("weight"))
        return _vectors(weights, F.sqrt(F.sum(F.col("weight") * F.col("weight"))), key)

    asked = (questions.where(F.col("question").isNotNull() & (strip_ws(F.col("question")) != ""))
             .select("question_id", F.lower("question").alias("text")))
    queries = asked.groupBy("text").agg(F.min("question_id").alias("query"))
    ranked = best_documents(
        materialize(spark, weighted(_with_terms(queries, "query", "text"), "query"), "question_weights"),
        materialize(spark, weighted(doc_tf, "path"), "procedure_weights"), top_k, decimals=9)
    return (asked.join(queries, "text").join(ranked, "query")
            .select("question_id", "rank", "path", F.round("score", 4).alias("score")))
