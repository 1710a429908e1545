"""Finds near-duplicate documents by circulant MinHash and confirms them on full sets.

A document is the set of its five-word shingles. Shingles fall on a circle of 2**22
places by one permutation; a second permutation ranks the places, and shifting it by
one place at a time gives as many MinHash coordinates as wanted from the two. Six
coordinates make a band: documents that agree on a band meet in a bucket.

Documents with equal sets are merged first. In each bucket all are compared with its
most central document, the one that meets the most others over all buckets. That joins
large groups without comparing every pair, also where their members are edited copies
of one text and lie further from each other than from it. Only where several components
are left around a center are documents compared across them, and only if they share a
shingle that tells them from the center. At a similarity of 0.85 a pair meets in at
least two of the 32 bands with a chance of 0.99999.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.components import connected_components
from coldline.llm.corpus import read_documents, whole_text
from coldline.llm.wordhash import blocks, mix, window_hashes, word_hashes
from coldline.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
BANDS, BAND_ROWS = 32, 6
PLACES = 1 << 22
ROWS_AT_ONCE = 2048


@lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    """The second permutation, with a view of every circular shift starting at each place."""
    ranks = np.random.default_rng(11).permutation(PLACES).astype(np.int32)
    n = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:n - 1]]), n)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a set: the least rank of its places under each shift."""
    places = ((shingles >> np.uint64(42)) * np.uint64(2654435761) + np.uint64(97)) % np.uint64(PLACES)
    ranks, best = _ranks(), None
    for first in range(0, len(places), ROWS_AT_ONCE):
        least = ranks[places[first:first + ROWS_AT_ONCE]].min(axis=0)
        best = least if best is None else np.minimum(best, least)
    return best


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(12)
    factors = rng.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
    parts = signatures.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    return mix((mix(parts + np.uint64(1)) * factors).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes; shorter texts are one shingle, empty ones none."""
    for first, end, data, offsets in blocks(texts):
        words, first_word = word_hashes(data, offsets, fold_case=True)
        hashes = window_hashes(words, SHINGLE_WORDS)
        for lo, hi in zip(first_word[:-1], first_word[1:]):
            if hi - lo >= SHINGLE_WORDS:
                yield np.unique(hashes[lo:hi - SHINGLE_WORDS + 1])
            else:
                yield window_hashes(words[lo:hi], hi - lo) if hi > lo else np.empty(0, np.uint64)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            digests.append((mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()))
            signatures.append(_signature(shingles) if len(shingles) else np.zeros(BANDS * BAND_ROWS, np.int32))
        if sizes:
            digests = np.array(digests, np.uint64).view(np.int64)
            keys = _band_keys(np.array(signatures)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())],
                ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        if sets:
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.ListArray.from_arrays(ends, np.concatenate(sets))],
                ["node", "shingles"])


def _sizes_allow(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def _least_shared(a: Column, b: Column) -> Column:
    """How many shingles two sets of these sizes share at least when they are similar."""
    return F.ceil(SIMILAR_PERCENT * (a + b) / (100 + SIMILAR_PERCENT) - 1e-6).cast("int")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the full sets ``in_a`` and ``in_b`` of the nodes ``a`` and ``b``."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b"))
    return pairs.join(right, "b").join(left, "a")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    both = F.size(F.array_intersect("in_a", "in_b"))
    return (_with_sets(pairs, sets)
            .where(100 * both >= SIMILAR_PERCENT * (F.size("in_a") + F.size("in_b") - both)).select("a", "b"))


def _pairs_apart(around: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different components that may be similar, among the documents around each center.

    ``around`` has ``center``, ``node``, its size ``n`` and its component ``root``, and the
    center's component ``main``. Sets that share at least s shingles also share one among
    the first n - s + 1 of each, in whatever order both are read. Here the shingles that the
    center lacks come first: what a document has in common with the center tells nothing
    about its likeness to the others around it. So no similar pair is lost, and edited
    copies of one text only meet where they share an edit.
    """
    smallest = around.groupBy("center").agg(F.min("n").alias("smallest"))
    partner = F.greatest(F.col("smallest"), F.ceil(SIMILAR_PERCENT * F.col("n") / 100 - 1e-6))
    ordered = F.concat(F.array_sort(F.array_except("in_b", "in_a")), F.array_sort(F.array_intersect("in_b", "in_a")))
    first = F.slice(ordered, F.lit(1), (F.col("n") - _least_shared(F.col("n"), partner) + 1).cast("int"))
    pairs = around.join(smallest, "center").withColumnsRenamed({"center": "a", "node": "b"})
    placed = _with_sets(pairs, sets).select(
        F.col("a").alias("center"), F.col("b").alias("node"), "n", "root", "main",
        F.posexplode(first).alias("at", "shingle"))
    others = placed.where("root <> main").select("center", "shingle", *[
        F.col(c).alias(f"{c}_b") for c in ("node", "n", "root", "at")])
    shared = _least_shared(F.col("n"), F.col("n_b"))
    return (others.join(placed, ["center", "shingle"])
            .where((F.col("root") != F.col("root_b")) & _sizes_allow(F.col("n"), F.col("n_b"))
                   & ((F.col("root") == F.col("main")) | (F.col("node") < F.col("node_b")))
                   & (F.col("at") <= F.col("n") - shared) & (F.col("at_b") <= F.col("n_b") - shared))
            .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct())


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The group of near-duplicates of every document.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable through similar documents) and ``kept`` (it is that
    document). Texts without words are linked with nothing and kept. Rows without an id
    take part; a group of only such rows has no component id and is kept whole. Other
    columns are not read.
    """
    return _grouped(spark, documents).drop("root")


def _grouped(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The rows of :func:`near_duplicates` with the ``root`` of their group, if they have words."""
    texts = documents.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), whole_text().alias("text"))
    rows = materialize(spark, texts.mapInArrow(
        _summarise, "doc_id bigint, text_hash bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                    "bands array<bigint>"), "shingle_summaries")
    # One node per distinct set, numbered in order of the smallest document id that has it.
    nodes = materialize(spark, rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.min("text_hash").alias("text_hash"),
        F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
        .orderBy(F.col("first_id").asc_nulls_last(), "set_a", "set_b")
        .withColumn("node", F.monotonically_increasing_id()), "shingle_set_nodes")

    members = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(spark, members.join(shared, "bucket"), "bucket_members")
    # A document that meets the most others lies in the middle of its group.
    company = members.groupBy("node").agg(F.sum("size").alias("met"), F.count("*").alias("buckets"))
    centers = (members.join(company, "node").groupBy("bucket")
               .agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("center")))
    wanted = nodes.join(company.where("buckets > 1"), "node").select("node", "text_hash")
    sets = materialize(spark, texts.join(wanted, "text_hash").select("node", "text").groupBy("node")
                       .agg(F.first("text").alias("text")).mapInArrow(
        _full_sets, "node bigint, shingles array<bigint>"), "full_shingle_sets")

    sizes = nodes.select(F.col("node").alias("a"), F.col("n").alias("n_a"))
    stars = (members.join(centers, "bucket").where("node <> center")
             .select(F.col("center").alias("a"), F.col("node").alias("b"), "n").distinct()
             .join(sizes, "a").where(_sizes_allow(F.col("n"), F.col("n_a"))).select("a", "b"))
    links = materialize(spark, _confirmed(stars, sets), "near_duplicate_links")
    groups = connected_components(spark, links)

    # Around groups where several components are left, compare documents across them. All
    # buckets whose centers are in one component are read around its most central document.
    placed = company.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    middle = placed.groupBy("root").agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("middle"))
    main = placed.join(middle, "root").select(F.col("node").alias("center"), F.col("root").alias("main"), "middle")
    around = (members.join(centers, "bucket").select("center", "node", "n").distinct().join(main, "center")
              .select(F.col("middle").alias("center"), "main", "node", "n").distinct()
              .join(placed.select("node", "root"), "node"))
    mixed = around.where("root <> main").select("center").distinct()
    across = _pairs_apart(materialize(spark, around.join(mixed, "center"), "documents_around_centers"), sets)
    more = materialize(spark, _confirmed(across, sets), "near_duplicate_links")
    if not more.isEmpty():
        groups = connected_components(spark, links.unionByName(more))

    roots = nodes.select(F.col("node").alias("root"), F.col("first_id").alias("component_id"))
    classes = (nodes.select("node", "set_a", "set_b").join(groups, "node", "left")
               .withColumn("root", F.coalesce("root", "node")).join(roots, "root")
               .select("set_a", "set_b", F.lit(True).alias("grouped"), "root", "component_id"))
    grouped = F.col("grouped") & (F.col("n_shingles") > 0)
    component = F.when(grouped, F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                    F.when(grouped, F.col("root")).alias("root"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def without_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents that stay when one of each group of near-duplicates is kept, all columns.

    Where several rows of a group have its smallest id, or all lack one, the smallest hash of
    a text decides, and one of equal rows stays. Texts without words are all kept.
    """
    found = materialize(spark, _grouped(spark, documents).select("doc_id", "text_hash", "root", "kept"),
                        "near_duplicate_groups")
    first = found.where("kept and root is not null")
    ties = first.groupBy("root").agg(F.count("*").alias("n"), F.min("text_hash").alias("stays")).where("n > 1")
    tied = materialize(spark, first.join(ties, "root").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        (F.col("text_hash") == F.col("stays")).alias("stays")).distinct(), "near_duplicate_ties")
    gone = found.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))

    def same(rows: DataFrame) -> Column:
        return documents["doc_id"].eqNullSafe(rows["_id"]) & (F.xxhash64(whole_text()) == rows["_hash"])

    gone = gone.unionByName(tied.drop("stays"))
    rest = documents.join(gone, same(gone), "left_anti")
    if tied.isEmpty():
        return rest
    stays = tied.where("stays")
    one = (documents.join(stays, same(stays), "left_semi").withColumn("_hash", F.xxhash64(whole_text()))
           .dropDuplicates(["doc_id", "_hash"]).drop("_hash"))
    return rest.unionByName(one)


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(spark, read_documents(spark, tables_dir)).drop("text_hash")
