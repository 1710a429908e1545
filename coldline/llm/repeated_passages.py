"""Passages that occur more than once in a corpus, found through difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two
positions reach it together after the same number of steps, fewer than the
period. Texts are hashed only where a word's position falls on the cover: two
copies of a passage of ``window`` words then always share an anchor, a hash of
the ``window - period + 1`` words that follow. Repeated anchors are extended: only
windows around them are hashed in full and counted.

Exact copies of a text are merged before its words are looked at, so the largest
group of copies costs as much as one text. Texts, anchors and windows are told
apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldline.llm.corpus import read_documents, whole_text
from coldline.llm.wordhash import blocks, mix, window_hashes, word_hashes, words_left

WINDOW_WORDS = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # every difference modulo 21 occurs between two of these


def check_cover(cover: tuple[int, ...], period: int) -> None:
    if {(a - b) % period for a in cover for b in cover} != set(range(period)):
        raise ValueError(f"{cover} is no difference cover modulo {period}")


def _repeated(rows: DataFrame) -> DataFrame:
    """Positions, per text, of the hashes that occur at least twice."""
    times = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    return (rows.withColumn("times", times).where("repeated or times > 1")
            .groupBy("text_hash").agg(F.collect_list("position").alias("positions")))


def _located(text_hash: np.ndarray, hashes: np.ndarray, position: np.ndarray) -> pa.RecordBatch:
    """Rows that say where each hash of a block of texts stands, and whether the block repeats it.

    Of a repeated hash only the first row carries it, to be counted with other blocks. The
    others are known to be repeated and get a number of their own instead, so that a passage
    that very many texts share is not counted in one task.
    """
    _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    others = repeated.copy()
    others[first] = False
    hashes = np.where(others, mix(text_hash.view(np.uint64) + position.astype(np.uint64)), hashes)
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(text_hash), pa.array(position.astype(np.int32)), pa.array(repeated)],
        ["hash", "text_hash", "position", "repeated"])


def _covered(positions, width: int, n: int) -> np.ndarray:
    """Which of n places lie within ``width`` places from a listed position on."""
    edges = np.zeros(n + width + 1, np.int32)
    positions = np.unique(positions)
    edges[positions] += 1
    edges[positions + width] -= 1
    return np.cumsum(edges)[:n] > 0


def _before(positions: np.ndarray, reach: int, n: int) -> np.ndarray:
    """Which of n places lie at most ``reach`` places before a listed position, or on it."""
    starts = np.maximum(positions - reach, 0)
    edges = np.zeros(n + 2, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, positions + 1, -1)
    return np.cumsum(edges)[:n] > 0


def repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, period: int = PERIOD,
                      cover: tuple[int, ...] = COVER) -> DataFrame:
    """Each document without the passages that also start anywhere else.

    A word is removed when it lies in a window of ``window`` consecutive words whose
    sequence starts at another place too, in the same document or another; every
    copy goes, the first included. Windows are judged on the input.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``
    (kept words joined by one space) and ``kept_sha256``. A missing text has no words.
    Rows with equal or missing ids are separate documents; other columns are not read.
    """
    check_cover(cover, period)
    anchor = window - period + 1
    if anchor < 1:
        raise ValueError("the period must not exceed the window")
    text_hash = F.xxhash64(whole_text())
    ids = documents.select("doc_id", text_hash.alias("text_hash"))
    texts = (documents.select(text_hash.alias("text_hash"), whole_text().alias("text"))
             .groupBy("text_hash").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies")))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_hash").to_numpy()
            for first, end, data, offsets in blocks(batch.column("text")):
                words, first_word = word_hashes(data, offsets)
                hashes = window_hashes(words, anchor)
                position, left = words_left(first_word)
                at = np.flatnonzero((left[:len(hashes)] >= anchor)
                                    & np.isin(position[:len(hashes)] % period, cover))
                rows = np.searchsorted(first_word, at, "right") - 1
                yield _located(keys[first:end][rows], hashes[at], position[at])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_hash").to_numpy()
            found = batch.column("positions")
            for first, end, data, offsets in blocks(batch.column("text")):
                words, first_word = word_hashes(data, offsets)
                hashes = window_hashes(words, window)
                position, left = words_left(first_word)
                near = np.zeros(len(words), bool)
                for row in range(first, end):
                    own = found[row].values.to_numpy()
                    lo, hi = first_word[row - first], first_word[row - first + 1]
                    near[lo:hi] = _before(own, window - anchor, hi - lo)
                at = np.flatnonzero(near[:len(hashes)] & (left[:len(hashes)] >= window))
                rows = np.searchsorted(first_word, at, "right") - 1
                yield _located(keys[first:end][rows], hashes[at], position[at])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, found = batch.column("copies").to_numpy(), batch.column("positions")
            totals, removed, kept = [], [], []
            for row, text in enumerate(batch.column("text")):
                words = text.as_py().encode().split()
                n = len(words)
                if copies[row] > 1 and n >= window:
                    gone = np.ones(n, bool)
                elif found[row].is_valid:
                    gone = _covered(found[row].values.to_numpy(), window, n)
                else:
                    gone = np.zeros(n, bool)
                totals.append(n)
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, out in zip(words, gone.tolist()) if not out))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_hash"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([k.decode() for k in kept], pa.string()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                ["text_hash", "n_words", "n_removed", "kept_text", "kept_sha256"])

    located = "hash bigint, text_hash bigint, position int, repeated boolean"
    shared = _repeated(texts.mapInArrow(anchors, located))
    passages = _repeated(texts.join(shared, "text_hash").mapInArrow(windows, located))
    kept = texts.join(passages, "text_hash", "left").mapInArrow(
        keep, "text_hash bigint, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string")
    return ids.join(kept, "text_hash").drop("text_hash")


def corpus_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of every document's text after its repeated passages went."""
    return repeated_passages(read_documents(spark, tables_dir)).drop("kept_text")
