"""Lines that many documents share, dropped everywhere but where they first occur."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.corpus import SPACES, read_documents, whole_text, with_value
from coldline.session import materialize

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS,
                   min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines whose key occurs in ``min_documents`` documents or more.

    A line's key is the line without ASCII white space at both ends and with A-Z
    lower-cased; keys shorter than ``min_chars`` code points never count. All lines of a
    shared key go, except those in the smallest ``doc_id`` that holds it. Keys are told
    apart by 96 bits of hashes and their length.

    Returns every input row and column, with ``text`` reassembled from the lines that
    stay, and ``n_lines`` and ``n_dropped`` added, in place of input columns of these names. A missing text is one empty line and
    comes back empty. Rows that share a ``doc_id`` are one document when documents are
    counted; rows without one count as one document that comes after all others.
    """
    documents = documents.drop("n_lines", "n_dropped")
    last = F.lit(2**63 - 1)
    found = documents.select(F.coalesce("doc_id", last).alias("_doc"),
                             F.xxhash64(whole_text()).alias("_text_hash"),
                             F.posexplode(F.split(whole_text(), "\n", -1)).alias("_line", "_value"))
    key = F.translate(F.btrim("_value", F.lit(SPACES)), ascii_uppercase, ascii_lowercase)
    lines = (found.select("_doc", "_text_hash", "_line", key.alias("_key"))
             .where(F.length("_key") >= min_chars)
             .select("_doc", "_text_hash", "_line", F.xxhash64("_key").alias("_key_hash"),
                     F.struct(F.hash("_key"), F.octet_length("_key")).alias("_key_check")))
    keys = ["_key_hash", "_key_check"]
    shared = (lines.groupBy(*keys, "_doc").agg(F.lit(1).alias("_in"))
              .groupBy(*keys).agg(F.count("_in").alias("_documents"), F.min("_doc").alias("_first"))
              .where(F.col("_documents") >= min_documents))
    # Read from storage, the few shared keys are broadcast if they are small; otherwise Spark can
    # split the lines of a very common key over several tasks.
    shared = materialize(documents.sparkSession, shared, "shared_lines")
    drops = (lines.join(shared, keys).where(F.col("_doc") != F.col("_first"))
             .groupBy("_doc", "_text_hash").agg(F.collect_set("_line").alias("_drops")))

    def without(lines_):
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines_) - 1), F.col("_drops"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines_, i)), "\n")

    text = F.when(F.col("_drops").isNull(), whole_text()).otherwise(
        with_value(F.split(whole_text(), "\n", -1), without))
    n_lines = F.length(whole_text()) - F.length(F.replace(whole_text(), F.lit("\n"), F.lit(""))) + 1
    rest = [c for c in documents.columns if c != "text"]
    return (documents.withColumns({"_doc": F.coalesce("doc_id", last),
                                   "_text_hash": F.xxhash64(whole_text())})
            .join(drops, ["_doc", "_text_hash"], "left")
            .select(*rest, text.alias("text"), n_lines.cast("long").alias("n_lines"),
                    F.coalesce(F.size("_drops"), F.lit(0)).cast("long").alias("n_dropped"))
            .select(*documents.columns, "n_lines", "n_dropped"))


def corpus_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of every document's text after its shared lines went."""
    return repeated_lines(read_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, line, i,
         translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
               generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i
        FROM documents)),
shared AS (
  SELECT key, min(doc_id) AS first FROM lines WHERE length(key) >= 10
  GROUP BY key HAVING count(DISTINCT doc_id) >= 2),
judged AS (
  SELECT l.*, s.key IS NOT NULL AND l.doc_id <> s.first AS dropped
  FROM lines l LEFT JOIN shared s ON l.key = s.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
