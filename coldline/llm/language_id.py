"""Names the language of texts by binary n-gram classifiers and error-correcting codes.

Every language has a codeword. One classifier per bit tells the languages with a 1
there from those with a 0, by hashed character trigrams. A text's language is the
one whose codeword costs least, each bit weighted by the loss its classifier's
margin causes; texts that fit several codewords about as well are marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.corpus import read_documents

BUCKETS = 1 << 15
SLICE_CHARS = 1 << 20
SMOOTHING = 0.5
FULL_EVIDENCE = 40  # trigrams from which on a margin counts in full
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's character trigrams, ends included, a slice at a time."""
    text = f" {text.lower()} "
    for start in range(0, len(text), SLICE_CHARS):
        codes = np.frombuffer(text[start:start + SLICE_CHARS + 2].encode("utf-32-le"), np.uint32)
        mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) \
            + codes[2:] * np.uint32(0xC2B2AE35)
        yield (mixed >> np.uint32(17)).astype(np.int64)


def codewords(n_languages: int) -> np.ndarray:
    """A row of -1 and 1 per language: all ways to part up to six, else random ones."""
    if n_languages < 2:
        return np.ones((n_languages, 0), np.int8)
    if n_languages <= 6:
        columns = [[(c >> k) & 1 for k in range(n_languages)] for c in range(1, 2 ** (n_languages - 1))]
        code = np.array(columns, np.int8).reshape(-1, n_languages).T
    else:
        bits = 6 * int(np.ceil(np.log2(n_languages)))
        code = np.random.default_rng(7).permuted(
            np.tile(np.arange(n_languages) % 2, (bits, 1)), axis=1).T
    return code * 2 - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            counts = totals.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))
            for grams in trigrams(text.as_py()):
                counts += np.bincount(grams, minlength=BUCKETS)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(seen)), pa.array(seen.astype(np.int32)), pa.array(counts[seen])],
            ["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and bit classifiers (a weight per bucket and bit) from all labelled texts.

    Trigrams are counted on the executors; the driver gets at most ``BUCKETS`` counts a
    language.
    """
    counts = (labelled.select("text", "lang").where("text is not null and lang is not null")
              .mapInArrow(_count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return [], np.zeros((BUCKETS, 0), np.float32)
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), SMOOTHING)
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"]] += counts["n"]
    shares = table / table.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = [np.log(shares[bit == 1].mean(axis=0)) - np.log(shares[bit == -1].mean(axis=0)) for bit in code.T]
    return languages, np.array(weights, np.float32).reshape(-1, BUCKETS).T


def _decode(margins: np.ndarray, code: np.ndarray) -> tuple[int, float]:
    """The codeword of least logistic loss, and how far it leads, from 0 to 1."""
    loss = np.logaddexp(0, -code * margins).sum(axis=1)
    odds = np.exp(loss.min() - loss)
    return int(loss.argmin()), float(1 / odds.sum())


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    languages, weights = model.value
    code = codewords(len(languages))
    for batch in batches:
        found, scores = [], []
        for text in batch.column("text").to_pylist():
            if not text or not languages or not any(map(str.isalpha, text)):
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            total, n = np.zeros(weights.shape[1]), 0
            for grams in trigrams(text):
                total += weights[grams].sum(axis=0)
                n += len(grams)
            best, score = _decode(total / n * min(n, FULL_EVIDENCE), code)
            found.append(languages[best])
            scores.append(score)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(found, pa.string()),
             pa.array(scores, pa.float64()), pa.array([s < AMBIGUOUS_BELOW for s in scores])],
            [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score", "ambiguous"])


def identify_languages(spark: SparkSession, documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every document.

    Learns from ``labelled`` (``text``, ``lang``); rows without either teach nothing.
    Texts that are missing or hold no letter, and all texts if nothing could be
    learned, get ``und`` and score 0. Repeated rows are judged alike, and teach again. Of the documents only ``doc_id`` and ``text`` are read.
    """
    model = spark.sparkContext.broadcast(learn_languages(labelled))
    return documents.select("doc_id", "text").mapInArrow(
        partial(_predict, model=model), "doc_id bigint, lang_pred string, score double, ambiguous boolean")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them."""
    documents = read_documents(spark, tables_dir)
    found = identify_languages(spark, documents, documents.where(~held_out(3, 1)))
    return found.withColumn("held_out", held_out(3, 1)).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")
