"""File sources: a folder of procedure documents and uploaded CSV tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPLOAD_EXTENSIONS = (".csv",)


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` (recursively) as one row: path relative to the
    folder, whole text and modification time, the shape of the documents table."""
    root = folder.rstrip("/") + "/"
    files = (spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
             .select(F.col("_metadata.file_path").alias("_full"), F.col("value").alias("body"),
                     F.col("_metadata.file_modification_time").alias("modified_at")))
    local = F.regexp_replace(F.col("_full"), "^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "")
    relative = F.element_at(F.split(local, re.escape(root.lstrip("/"))), -1)
    return files.select(relative.alias("path"), "body", "modified_at")


def normalise_names(df: DataFrame) -> DataFrame:
    """Column names trimmed, lower-cased, spaces and hyphens as underscores."""
    return df.toDF(*[c.strip().lower().replace(" ", "_").replace("-", "_") for c in df.columns])


def read_upload_csv(spark: SparkSession, path: str, sep: str = ",",
                    encoding: str = "UTF-8") -> DataFrame:
    """An uploaded CSV table with a header row and normalised column names.

    Only CSV is accepted; spreadsheets must be exported to CSV first.
    """
    if not path.lower().endswith(UPLOAD_EXTENSIONS):
        raise ValueError(f"unsupported upload {path!r}: use CSV")
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
          .option("mode", "PERMISSIVE").csv(path))
    return normalise_names(df)
