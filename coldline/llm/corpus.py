"""The text tables of a corpus and the expressions shared by its operators.

Words are runs of characters other than ASCII white space (space, tab to
carriage return). A row without a text counts as an empty text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_COLUMNS).parquet(os.path.join(tables_dir, "documents.parquet"))


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def whole_text(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def with_value(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it any number of times in ``body(value)``.

    Inside a lambda Spark would otherwise repeat the expression for every element.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
