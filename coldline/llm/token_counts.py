"""Token counts of texts, kept in a cache keyed by what was counted.

A count depends on the text and the tokenizer only. The cache is a Parquet table
of (version, digest, n_tokens): ``version`` is a digest of the tokenizer's file and
settings, ``digest`` the SHA-256 of the text's UTF-8 bytes. A run joins its texts to
the cache, encodes each distinct text that is missing once, appends those counts
and reads all of them back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.corpus import read_documents, whole_text
from coldline.session import run_folder

TOKEN_LIMIT = 1024
PIECE_CHARS = 1 << 20
#: Texts encoded at once, so that only a few are held as tokens.
TEXTS_AT_ONCE = 64
#: A single space between two visible characters always begins a new token.
TOKEN_EDGE = re.compile(r"(?<=\S) (?=\S)")
CACHE_COLUMNS = "version string, digest binary, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """A digest of all that decides a count: the tokenizer's file and its library."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read() + tokenizers.__version__.encode()).hexdigest()


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where a token begins anyway, so the pieces' counts add up."""
    start = 0
    while len(text) - start > size:
        edge = TOKEN_EDGE.search(text, start + size)
        if edge is None:
            break
        yield text[start:edge.start()]
        start = edge.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tokenizers.Tokenizer:
    """The tokenizer of a file, without truncation or padding, on one core as the other tasks need theirs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = tokenizers.Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def count_tokens(path: str, texts: list[str]) -> list[int]:
    """Tokens of each text, without any that the tokenizer adds at its ends."""
    parts = [(i, piece) for i, text in enumerate(texts) for piece in pieces(text)]
    counts = [0] * len(texts)
    for start in range(0, len(parts), TEXTS_AT_ONCE):
        some = parts[start:start + TEXTS_AT_ONCE]
        encoded = _tokenizer(path).encode_batch_fast([piece for _, piece in some], add_special_tokens=False)
        for (i, _), tokens in zip(some, encoded):
            counts[i] += len(tokens)
    return counts


def token_counts(spark: SparkSession, documents: DataFrame, tokenizer_file: str, cache_path: str,
                 token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text, encoding only what the cache does not hold.

    ``tokenizer_file`` is a file of the ``tokenizers`` library on the Spark driver, of a kind
    that begins a token at a space between words; Spark ships it to the executors. ``cache_path`` is a folder on shared storage that later runs
    may use again. Two runs at once may both append a text; readers take one count.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``
    (more than ``token_limit`` tokens). A missing text counts as empty. Rows with equal
    or missing ids stay separate; other columns are not read.
    """
    version = tokenizer_version(tokenizer_file)
    spark.sparkContext.addFile(tokenizer_file)
    file_name = os.path.basename(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(count_tokens(SparkFiles.get(file_name), batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(version, len(batch)), batch.column("digest"), counts],
                ["version", "digest", "n_tokens"])

    digest = F.unhex(F.sha2(whole_text(), 256))
    spark.createDataFrame([], CACHE_COLUMNS).write.mode("append").parquet(cache_path)
    cache = (spark.read.schema(CACHE_COLUMNS).parquet(cache_path).where(F.col("version") == version)
             .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    missing = (documents.select(digest.alias("digest"), whole_text().alias("text"))
               .groupBy("digest").agg(F.first("text").alias("text"))
               .join(cache, "digest", "left_anti"))
    missing.mapInArrow(encode, CACHE_COLUMNS).write.mode("append").parquet(cache_path)

    counts = (spark.read.schema(CACHE_COLUMNS).parquet(cache_path).where(F.col("version") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return (documents.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                             digest.alias("digest"))
            .join(counts, "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit")))


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of all documents by the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return token_counts(spark, read_documents(spark, tables_dir),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                        run_folder(spark, "token_count_cache"))
