"""Mixes the sources of a corpus to target weights by a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and cut into blocks of
equally many words. Slots are dealt to sources by a golden-ratio sequence of points
mapped through the sources' cumulative shares, so any stretch of the schedule holds
the sources near their weights. The n-th slot of a source plays its n-th block; a
source that is due more words than it has starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldline.llm.corpus import read_documents, whole_text, words_of
from coldline.session import materialize

WEIGHTS = (3, 1, 2)
SHARE_OF_INPUT = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
SHUFFLE_ROWS = 20_000
SLOT_RUN = 1 << 16
CELLS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   share_of_input: float = SHARE_OF_INPUT, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source is due: its share by weight, at most ``max_repeats`` times its size.

    Weights go round the sources in order of their names, a missing name last. What a
    capped source cannot take is shared by weight among the others. One row per source
    is ordered in a single task; documents are summed before.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    by_ratio = Window.orderBy("ratio", "number")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    weighed = (sources.withColumn("number", number)
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights)))
               .withColumn("cap", F.col("source_size") * float(max_repeats))
               .withColumn("ratio", F.col("cap") / F.col("weight"))
               .withColumn("level", (
                   F.sum("source_size").over(everything) * share_of_input
                   - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                   / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))))
    # The level per weight is right from the first source, by ratio, whose cap it stays under.
    level = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "number", "level"))).over(everything)
    return weighed.withColumn("target", F.least(
        F.col("cap"), F.coalesce(level["level"], F.col("ratio")) * F.col("weight"))).select(
        "source", "number", "documents", "source_size", "target")


def _laid_out(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Each document's first word position in its source's shuffled order.

    Documents are ordered within buckets of a hash, of about ``SHUFFLE_ROWS`` rows each,
    and buckets are offset by the sizes before them.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 1)
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("draw", draw)
            .withColumn("bucket", F.floor(F.col("draw") / float(2**63) * F.ceil(F.col("documents") / SHUFFLE_ROWS))))
    within = Window.partitionBy("number", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
               .select("number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    return (rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(offsets, ["number", "bucket"])
            .withColumn("start", F.col("start") + F.col("offset")).drop("draw", "bucket", "offset", "documents"))


def slot_schedule(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which block every slot plays: ``slot``, ``number`` (the source), ``block``, ``words``.

    ``words`` is the part of the block that is played; only a source's last slot plays
    less than all of it. Points are dealt until each source has its slots; the few a
    source still lacks then close the schedule.
    """
    rest = F.col("due") % F.col("source_size")
    per_pass = F.ceil(F.col("source_size") / block_words)
    due = (targets.withColumn("due", F.floor("target")).where("due > 0")
           .withColumn("rest", rest).withColumn("blocks", per_pass)
           .withColumn("slots", F.floor(F.col("due") / F.col("source_size")) * F.col("blocks")
                       + F.ceil(F.col("rest") / block_words)))
    everything = Window.partitionBy(F.lit(1))
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = (due.withColumn("high", F.sum("slots").over(upto) / F.sum("slots").over(everything))
              .withColumn("low", F.col("high") - F.col("slots") / F.sum("slots").over(everything))
              .select("number", "low", "high", "slots", "blocks", "rest"))
    total = shares.agg(F.coalesce(F.sum("slots"), F.lit(0)).cast("long")).first()[0]

    cell = F.floor(F.col("point") * CELLS)
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    points = (spark.range(total).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0).alias("point"))
              .withColumn("cell", cell).withColumn("run", F.floor(F.col("slot") / SLOT_RUN)))
    dealt = points.join(cells, "cell").where("point >= low and point < high").select("slot", "run", "number")
    within = Window.partitionBy("number", "run").orderBy("slot")
    before = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (dealt.groupBy("number", "run").agg(F.count("*").alias("n"))
            .select("number", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1).join(runs, ["number", "run"])
              .select("slot", "number", (F.col("rank") + F.col("offset")).alias("rank")))
    lacking = (shares.join(dealt.groupBy("number").agg(F.count("*").alias("n")), "number", "left")
               .withColumn("n", F.coalesce("n", F.lit(0))).where("n < slots")
               .select("number", F.explode(F.sequence("n", F.col("slots") - 1)).alias("rank"))
               .select((total + F.col("rank")).alias("slot"), "number", "rank"))
    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest") % block_words > 0)
    return (ranked.unionByName(lacking).join(shares, "number").where("rank < slots")
            .select("slot", "number", (F.col("rank") % F.col("blocks")).alias("block"),
                    F.when(last, F.col("rest") % block_words).otherwise(block_words).alias("words")))


def mix_sources(spark: SparkSession, documents: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                share_of_input: float = SHARE_OF_INPUT, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Deal out a mix of about ``share_of_input`` times the corpus.

    Returns two tables. The laid-out documents, one row per input row: ``doc_id``,
    ``source``, ``number`` (of the source), ``start``, ``size``, ``source_size`` and
    ``target``, all in words. And the playlist: ``slot``, ``number``, ``start`` (which name a
    document), ``first_word`` and ``n_words`` of the document's part in that slot.

    A missing text has no words and is never played; a missing source is a source of its
    own. Equal rows are laid out one after another. Reruns give the same tables.
    """
    sizes = materialize(spark, documents.select(
        "doc_id", "source", F.xxhash64(whole_text()).alias("text_hash"),
        F.size(words_of(whole_text())).cast("long").alias("size")), "document_sizes")
    targets = source_targets(sizes, weights, share_of_input, max_repeats)
    laid = materialize(spark, _laid_out(sizes, targets, seed), "laid_out_documents")

    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    parts = (laid.where("size > 0").withColumn("block", F.explode(blocks))
             .withColumn("from", F.greatest("start", F.col("block") * block_words))
             .withColumn("to", F.least(end, (F.col("block") + 1) * block_words))
             .select("number", "block", "start", "from", "to"))
    played: Column = F.least("to", F.col("block") * block_words + F.col("words")) - F.col("from")
    playlist = (slot_schedule(spark, targets, block_words).join(parts, ["number", "block"])
                .withColumn("n_words", played).where("n_words > 0")
                .select("slot", "number", "start", (F.col("from") - F.col("start")).alias("first_word"), "n_words"))
    return laid, playlist


def mixed_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """How many words of each document the standard mix takes, repeats counted."""
    laid, playlist = mix_sources(spark, documents)
    taken = playlist.groupBy("number", "start").agg(F.sum("n_words").alias("words"))
    return laid.join(taken, ["number", "start"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def corpus_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixed_documents(spark, read_documents(spark, tables_dir))
