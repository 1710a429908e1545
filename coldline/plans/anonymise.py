"""Copies of the compliance tables without names and codes, still fit for tracing.

Names and codes are replaced by keyed digests. The key is drawn anew for every export and
kept nowhere, so nobody can find an original by trying all possible ones.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.functions.codes import link_key, strip_ws
from coldline.sources.tables import read_table

# What is replaced: table -> column -> group within which equal values stay equal.
REPLACED: dict[str, dict[str, str]] = {
    "batches": {"supplier": "supplier", "operator": "staff", "concession_approved_by": "staff",
                "batch_code": "code", "raw_material_batch": "code"},
    "raw_materials": {"supplier": "supplier", "batch_code": "code"},
    "concessions": {"approved_by": "staff", "batch_code": "code"},
    "customer_orders": {"customer": "customer", "production_batch": "code"},
    "products": {"customer": "customer"},
    "temperature_logs": {"recorded_by": "staff"},
}


def substitute(value: Column, group: str, key: str) -> Column:
    """The digest that stands for a value; codes compare trimmed and upper-cased, names as stored.

    Missing and blank values stay. The key goes in before and after the value, so that no
    longer value can be derived from a known substitute.
    """
    compared = link_key(value) if group == "code" else value
    digest = F.sha2(F.concat(F.lit(f"{key}:{group}:"), compared, F.lit(f":{key}")), 256)
    return F.when(strip_ws(value) != "", F.concat(F.lit(f"{group}-"), digest)).otherwise(value)


def anonymised(df: DataFrame, columns: dict[str, str], key: str) -> DataFrame:
    return df.withColumns({c: substitute(F.col(c), group, key) for c, group in columns.items()})


def anonymised_export(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write all tables to ``out_dir`` in place of an earlier export; count values in the copies.

    One row per replaced column: how many values are ``filled``, and how many different ones.
    """
    key = secrets.token_hex(32)
    counts = None
    for table, columns in REPLACED.items():
        path = os.path.join(out_dir, f"{table}.parquet")
        anonymised(read_table(spark, tables_dir, table), columns, key).write.mode("overwrite").parquet(path)
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        # Values are counted one by one first, so that a frequent one does not fill a task.
        found = (spark.read.parquet(path).select(cells.alias("cell")).select("cell.*")
                 .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("filled", F.coalesce(strip_ws(F.col("value")) != "", F.lit(False)))
                 .groupBy("column_name").agg(F.coalesce(F.sum(F.when(F.col("filled"), F.col("n"))), F.lit(0)).alias("filled"),
                                             F.count_if("filled").alias("originals"))
                 .select(F.lit(table).alias("table_name"), "column_name", "filled", "originals"))
        counts = found if counts is None else counts.unionByName(found)
    return counts


def _counts_sql(table: str, column: str, group: str) -> str:
    trimmed = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    compared = f"upper({trimmed})" if group == "code" else column
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS filled, "
            f"count(DISTINCT {compared}) AS originals FROM {table} WHERE {trimmed} <> ''")


ANONYMISED_EXPORT_SQL = "\nUNION ALL ".join(
    _counts_sql(table, column, group) for table, columns in REPLACED.items() for column, group in columns.items())
