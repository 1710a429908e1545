"""Turns a raw document table into a training mix, stage by stage.

Each stage works on all that the one before kept, and its result is written to the
shared folder before the next begins. All stages but the last keep the columns of the
documents; the last tells how many words of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.benchmark_leaks import without_benchmark_leaks
from coldline.llm.corpus import read_corpus_table, read_documents
from coldline.llm.near_duplicates import without_near_duplicates
from coldline.llm.quality_rules import quality_rules
from coldline.llm.repeated_lines import repeated_lines
from coldline.llm.source_mix import mixed_documents
from coldline.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules(spark, docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(spark, docs)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_leaks(spark, docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaked_documents),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
