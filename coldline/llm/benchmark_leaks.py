"""Finds benchmark passages in documents, also after small edits.

Edit distance is hard to search by, Hamming distance is easy. A random walk turns one
into the other (the CGK embedding): it reads a window, writes the character it stands
on, and steps on or stays by a coin that depends on the step and that character. After
an edit two walks soon fall in step again, so windows a few edits apart give outputs
that differ in few places. Hashes of sampled places then meet with a known chance, and
a number of walks and samples brings the recall to its target.

Windows begin at each word of documents and of benchmark items, so that windows of the same
passage are aligned wherever its words are. Their size is such that some window of an item has
few edits even where a seventh of the item is edited. Where hashes meet, the whole item is
compared with the document by exact edit distance, unless they share too few short strings for that.

Items of fewer than ``SHORT_ITEM_BYTES`` bytes hold few such windows. They have smaller ones, and copies without edits are found by a hash of the
whole item at every place where a word or sign begins.

The benchmark is the query side: it is read in blocks of ``ITEMS_AT_ONCE`` items, and each
block is matched against all documents, wherever they are, in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.corpus import read_corpus_table, read_documents, whole_text
from coldline.llm.wordhash import BYTE_BASE, SPACE_BYTES, blocks, inverse, mix, powers, word_starts
from coldline.session import run_folder

ITEMS_AT_ONCE = 10_000
MAX_EDIT_SHARE = 0.15
MIN_ITEM_BYTES = 32
SHORT_ITEM_BYTES = 64
SHORT_WINDOW_BYTES = 16
WINDOW_BYTES = 24
GRAM_BYTES = 5
WALKS, SAMPLES, SAMPLED_PLACES = 2, 4, 9
WINDOWS_AT_ONCE, WALKED_AT_ONCE, HITS_AT_ONCE = 1 << 16, 1 << 13, 1 << 20
FILTER_BITS = 22
SHORT_FILTER_BITS = 16

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[SPACE_BYTES] = 32


@lru_cache(maxsize=4)
def _walks(window: int) -> list[tuple[np.ndarray, list[list[int]]]]:
    """For each walk, 64 coins of every byte value, and the samples that read each step."""
    steps = 2 * window
    if steps > 64:
        raise ValueError("a walk has at most 64 steps, one for each coin")
    rng = np.random.default_rng(window)
    # One place from each stretch of the walk, so that no hash depends on a few first words only.
    edges = np.linspace(0, steps, SAMPLED_PLACES + 1).astype(int)
    walks = []
    for _ in range(WALKS):
        coins = rng.integers(-2**63, 2**63, 256, dtype=np.int64)
        sampled = [rng.integers(edges[:-1], edges[1:]).tolist() for _ in range(SAMPLES)]
        walks.append((coins, [[s for s in range(SAMPLES) if step in sampled[s]] for step in range(steps)]))
    return walks


def embed(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Hashes of every window: one row for each sample of each walk.

    ``data`` must go on for twice ``window`` bytes after the last start.
    """
    keys = np.empty((WALKS * SAMPLES, len(starts)), np.int64)
    factor = np.int64(0x1E3779B97F4A7C15)
    for walk, (coins, readers) in enumerate(_walks(window)):
        # A byte's coins also stand for the byte itself in the hashes.
        tossed = coins[data]
        for first in range(0, len(starts), WALKED_AT_ONCE):
            at = starts[first:first + WALKED_AT_ONCE].astype(np.int64)
            own = keys[walk * SAMPLES:(walk + 1) * SAMPLES, first:first + WALKED_AT_ONCE]
            own[:] = np.arange(1, SAMPLES + 1)[:, None]
            seen = np.empty_like(at)
            for step, samples in enumerate(readers):
                np.take(tossed, at, out=seen, mode="clip")
                for sample in samples:
                    own[sample] ^= seen
                    own[sample] *= factor
                seen >>= step
                seen &= 1
                at += seen
    return keys.view(np.uint64)


def edit_distance_within(item: bytes, text: bytes) -> int:
    """The least edits that turn ``item`` into some part of ``text``, by bit-parallel columns."""
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    where: dict[int, int] = {}
    for i, byte in enumerate(item):
        where[byte] = where.get(byte, 0) | 1 << i
    rises, falls, distance, best = full, 0, m, m
    for byte in text:
        match = where.get(byte, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        up = falls | ~(diagonal | rises) & full
        down = rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises = down | ~(diagonal | up) & full
        falls = up & diagonal
        best = min(best, distance)
    return best


def _grams(data: np.ndarray, start: int, end: int) -> list[int]:
    """All strings of ``GRAM_BYTES`` bytes between two places, as numbers; ``data`` must go on for 3 bytes."""
    if end - start < GRAM_BYTES:
        return []
    longs = np.ndarray(end - start - GRAM_BYTES + 1, "<u8", data, start, (1,))
    return (longs & np.uint64((1 << 8 * GRAM_BYTES) - 1)).tolist()


def _inside_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a letter or digit stands on both sides of each place between two bytes.

    Scripts of three bytes a character, many of them written without spaces, count as signs.
    """
    two_bytes = (data >= 0xC2) & (data < 0xE0)
    letters = ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | two_bytes
    letters[1:] |= two_bytes[:-1]
    inside = np.zeros(len(data) + 1, bool)
    inside[1:-1] = letters[1:] & letters[:-1]
    inside[offsets] = False
    return inside


def _hash_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers(BYTE_BASE, len(data)), out=sums[1:])
    return sums


class ItemIndex:
    """The embedded windows of a block of benchmark items, by size."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in items]
        self.texts = [_FOLD[np.frombuffer(text.strip().encode(), np.uint8)] for _, text in items]
        self.lengths = np.array([len(data) for data in self.texts], np.int64)
        self.grams = [set(_grams(np.append(data, np.zeros(8, np.uint8)), 0, len(data))) for data in self.texts]
        found: dict[int, list[tuple[int, int]]] = {}
        self.short: dict[int, dict[bytes, list[int]]] = {}
        for number, data in enumerate(self.texts):
            starts, _ = word_starts(data, np.array([0, len(data)]))
            if 0 < len(data) < SHORT_ITEM_BYTES:
                self.short.setdefault(len(data), {}).setdefault(data.tobytes(), []).append(number)
                if len(data) >= MIN_ITEM_BYTES:
                    fits = starts[starts + SHORT_WINDOW_BYTES <= len(data)]
                    found.setdefault(SHORT_WINDOW_BYTES, []).extend((number, int(s)) for s in fits)
            if len(data) < SHORT_ITEM_BYTES:
                continue
            fits = starts[starts + WINDOW_BYTES <= len(data)]
            found.setdefault(WINDOW_BYTES, []).extend((number, int(s)) for s in (fits if len(fits) else starts[:1]))
        self.sizes = {}
        for window, windows in found.items():
            if not windows:
                continue
            padded = [np.concatenate([self.texts[n][s:], np.zeros(2 * window, np.uint8)]) for n, s in windows]
            begins = np.cumsum([0, *map(len, padded)])[:-1]
            keys = embed(np.concatenate(padded), begins, window)
            order = np.argsort(keys, axis=1)
            bits = np.zeros((len(keys), 1 << FILTER_BITS), bool)
            for sample, row in enumerate(keys):
                bits[sample, row >> np.uint64(64 - FILTER_BITS)] = True
            self.sizes[window] = (np.array(windows), np.take_along_axis(keys, order, 1), order, bits)

    def matches(self, data: np.ndarray, offsets: np.ndarray, max_edit_share: float
                ) -> Iterator[tuple[int, int, int]]:
        """Row, item and edits of every passage found in a block of texts."""
        folded = np.concatenate([_FOLD[data], np.zeros(2 * WINDOW_BYTES, np.uint8)])
        starts, _ = word_starts(data, offsets)
        tried: dict[int, tuple[int, int, int]] = {}
        for window in self.sizes:
            for first in range(0, len(starts), WINDOWS_AT_ONCE):
                for at, number, start in self._hits(folded, starts[first:first + WINDOWS_AT_ONCE], window):
                    self._compare(folded, offsets, at, number, start, max_edit_share, tried)
        best = dict.fromkeys(self._short_copies(folded[:len(data)], offsets), 0)
        for row, number, edits in tried.values():
            if edits <= max_edit_share * len(self.texts[number]):
                best[row, number] = min(edits, best.get((row, number), edits))
        for (row, number), edits in best.items():
            yield row, self.ids[number], edits

    def _hits(self, data: np.ndarray, starts: np.ndarray, window: int
              ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where windows meet windows of items: their place, the item, and where the item would start."""
        windows, known, order, bits = self.sizes[window]
        part = data[starts[0]:starts[-1] + 2 * window]
        for sample, keys in enumerate(embed(part, starts - starts[0], window)):
            hits = np.flatnonzero(bits[sample, keys >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(known[sample], keys[hits])
            times = np.searchsorted(known[sample], keys[hits], "right") - low
            ends = np.cumsum(times)
            # A text that repeats what many items share has many hits; a bounded number is listed at once.
            for some in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(ends // HITS_AT_ONCE)) + 1):
                n = times[some]
                place = np.arange(n.sum()) + np.repeat(low[some] - np.cumsum(n) + n, n)
                number, shift = windows[order[sample, place]].T
                at = np.repeat(starts[hits[some]], n)
                yield at, number, at - shift

    def _short_copies(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Row and number of every short item that stands in a text without edits."""
        if not self.short or not len(data):
            return
        inside = _inside_words(data, offsets)
        starts = np.flatnonzero(~inside[:-1] & (data & 0xC0 != 0x80))
        sums, back = _hash_sums(data), powers(inverse(BYTE_BASE), len(data))[starts]
        high = np.uint64(64 - SHORT_FILTER_BITS)
        for length, items in self.short.items():
            wanted = np.zeros(1 << SHORT_FILTER_BITS, bool)
            wanted[[int(mix(_hash_sums(np.frombuffer(item, np.uint8))[-1:])[0] >> high) for item in items]] = True
            n = int(np.searchsorted(starts, len(data) - length, "right"))
            hashes = mix((sums[starts[:n] + length] - sums[starts[:n]]) * back[:n])
            for at in starts[:n][wanted[hashes >> high]].tolist():
                numbers = items.get(data[at:at + length].tobytes(), ())
                row = int(np.searchsorted(offsets, at, "right")) - 1
                if at + length <= offsets[row + 1] and not (length < MIN_ITEM_BYTES and inside[at + length]):
                    yield from ((row, number) for number in numbers)

    def _compare(self, data: np.ndarray, offsets: np.ndarray, at: np.ndarray, number: np.ndarray, start: np.ndarray,
                 max_edit_share: float, tried: dict[int, tuple[int, int, int]]) -> None:
        """Compare items with the texts around places where windows met, once for each stretch."""
        row = np.searchsorted(offsets, at, "right") - 1
        slack = self.lengths[number] // 4
        stretch = (row * len(self.texts) + number) * (len(data) + 8) + start // (slack + 1) + 8
        stretch, first = np.unique(stretch, return_index=True)
        lows = np.maximum(start - slack, offsets[row])[first].tolist()
        highs = np.minimum(start + self.lengths[number] + slack, offsets[row + 1])[first].tolist()
        for key, r, n, lo, hi in zip(stretch.tolist(), row[first].tolist(), number[first].tolist(), lows, highs):
            if key in tried:
                continue
            # An edit changes GRAM_BYTES grams at most, so a text within reach holds enough of the item's.
            grams, length = self.grams[n], len(self.texts[n])
            shared = len(grams.intersection(_grams(data, lo, hi)))
            edits = length
            if shared >= len(grams) - GRAM_BYTES * int(max_edit_share * length):
                text, wanted = data[lo:hi].tobytes(), self.texts[n].tobytes()
                edits = 0 if wanted in text else edit_distance_within(wanted, text)
            tried[key] = r, n, edits


def benchmark_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame,
                    max_edit_share: float = MAX_EDIT_SHARE) -> DataFrame:
    """Every benchmark item found in every document: ``doc_id``, ``text_hash``, ``item_id``, ``edits``.

    A passage counts when at most ``max_edit_share`` of the item's bytes must be edited to
    get it; case and the kind of white space don't matter. Items of fewer than
    ``MIN_ITEM_BYTES`` bytes count only as whole words and without edits; an item of a common
    word or two is thus found in many documents. Blank and missing texts are skipped.
    Repeated rows repeat their results; other columns are not read.
    """
    columns = "doc_id bigint, text_hash bigint, item_id bigint, edits int"
    path = run_folder(spark, "benchmark_leaks")
    texts = documents.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), whole_text().alias("text"))
    spark.createDataFrame([], columns).write.parquet(path)
    items = (benchmark.where("item_id is not null and text is not null").select("item_id", "text")
             .distinct().toLocalIterator())
    while block := [tuple(row) for row in islice(items, ITEMS_AT_ONCE)]:
        index = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = ItemIndex(index.value)
            for batch in batches:
                for first, end, data, offsets in blocks(batch.column("text")):
                    found = list(known.matches(data, offsets, max_edit_share))
                    rows = pa.array([first + row for row, _, _ in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
                         pa.array([item for _, item, _ in found], pa.int64()),
                         pa.array([edits for _, _, edits in found], pa.int32())],
                        ["doc_id", "text_hash", "item_id", "edits"])

        texts.mapInArrow(search, columns).write.mode("append").parquet(path)
        index.destroy()
    return spark.read.schema(columns).parquet(path)


def without_benchmark_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, all columns."""
    leaks = benchmark_leaks(spark, documents, benchmark).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(whole_text()) == leaks["_hash"])
    return documents.join(leaks, same, "left_anti")


def corpus_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the benchmark in the corpus's documents."""
    return benchmark_leaks(spark, read_documents(spark, tables_dir),
                           read_corpus_table(spark, tables_dir, "benchmark")).drop("text_hash")
