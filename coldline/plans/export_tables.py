"""Loads ERP report exports into typed tables, one for each kind of data.

Nothing is ever changed in place. Each load appends the rows of new and changed files in a
partition of its own, and then enters these files in a ledger. A table's current rows are
those of the load that the ledger names last for their file. A load that breaks off leaves
rows that no ledger names, so it can simply be run again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldline.functions.codes import strip_ws
from coldline.operators.erp import COLUMN_ALIASES, FOLDER_KINDS, MERGED_FILL_RANGE, parse_timestamp_text, with_headers
from coldline.session import materialize
from coldline.streaming.streams import path_exists

LEDGER = "path string, kind string, loaded boolean, digest string, load string, number long"
WHOLE_NUMBERS = ["line_number"]
NUMBERS = ["raw_input_kg", "finished_output_kg", "waste_kg", "yield_pct", "temperature", "quantity_kg",
           "temperature_on_arrival"]


def column_type(name: str) -> str:
    """The type of a canonical column."""
    if name == "recorded_at":
        return "timestamp"
    if name == "date" or name.endswith("_date"):
        return "date"
    return "int" if name in WHOLE_NUMBERS else "double" if name in NUMBERS else "string"


def table_columns(folder_kind: str) -> dict[str, str]:
    """The canonical columns of a kind and their types, in the order of its aliases."""
    return {name: column_type(name) for _, name in COLUMN_ALIASES[FOLDER_KINDS[folder_kind]]}


def typed(text: Column, dtype: str) -> Column:
    """Text as a value of its type; NULL if it is none. Dates are day-first unless they are ISO."""
    if dtype in ("date", "timestamp"):
        return parse_timestamp_text(text).cast(dtype)
    if dtype == "int":
        number = text.try_cast("double")
        return F.when(number == F.floor(number), number).try_cast("int")
    if dtype == "double":
        number = text.try_cast("double")
        return F.when(F.abs(number) < float("inf"), number)
    return text


def file_kind(path: Column) -> Column:
    """The name of the file's own folder, NULL if it lies in none."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) > 1, F.get(parts, F.size(parts) - 2))


def typed_rows(files: DataFrame, folder_kind: str) -> DataFrame:
    """The data rows of export files of one kind under their canonical columns.

    Rows that only separate groups are left out: those with an empty first cell whose other
    filled cells all say the same. A text column filled in few rows of a file holds merged
    groups, so its blanks take the value above.
    """
    def fills(cells: Column) -> Column:
        return F.size(F.array_distinct(F.filter(cells, lambda c: c != "")))

    columns = table_columns(folder_kind)
    mapped = with_headers(files, F.lit(FOLDER_KINDS[folder_kind]))
    data = F.filter(F.transform("data", lambda i: F.get(F.col("cells"), i)),
                    lambda cells: ~((F.get(cells, 0) == "") & (fills(cells) == 1)))
    rows = mapped.select("path", "targets", F.posexplode(data).alias("row", "cells"))
    cell = {name: F.nullif(strip_ws(F.get("cells", (F.array_position("targets", name) - 1).cast("int"))), F.lit(""))
            for name in columns}
    texts = rows.select("path", "row", *[c.alias(name) for name, c in cell.items()])

    file = Window.partitionBy("path").orderBy("row")
    above = file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    low, high = MERGED_FILL_RANGE

    def filled(name: str) -> Column:
        share = F.count(name).over(whole) / F.count(F.lit(1)).over(whole)
        return F.when((share > low) & (share < high), F.last(name, ignorenulls=True).over(above)).otherwise(F.col(name))

    return texts.select("path", "row", *[
        typed(filled(name) if dtype == "string" else F.col(name), dtype).alias(name) for name, dtype in columns.items()])


def _read(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns)


def ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last entry of every file."""
    newest = F.max_by(F.struct("kind", "loaded", "digest", "load", "number"), "number").alias("entry")
    return (_read(spark, os.path.join(out_dir, "ledger"), LEDGER).groupBy("path").agg(newest)
            .select("path", "entry.*"))


def read_loaded(spark: SparkSession, out_dir: str, folder_kind: str) -> DataFrame:
    """The current rows of one table, with the ``path`` of their file and their ``row`` in it."""
    columns = ", ".join(f"{name} {dtype}" for name, dtype in table_columns(folder_kind).items())
    rows = _read(spark, os.path.join(out_dir, folder_kind), f"path string, row int, {columns}, load string")
    current = ledger(spark, out_dir).where("loaded").select("path", "load")
    return rows.join(current, ["path", "load"], "left_semi").drop("load")


def load_exports(spark: SparkSession, exports: DataFrame, out_dir: str) -> DataFrame:
    """Bring the tables in ``out_dir`` up to date with these files; tell what became of each.

    Returns ``path``, ``kind``, whether the file was ``loaded`` and its ``rows`` in the table.
    Only CSV files in a folder named for their kind are. Files already loaded with the same
    content are not read again; a changed file replaces its own rows. Paths must not repeat.
    """
    path, kind = F.col("path"), file_kind(F.col("path"))
    loadable = F.coalesce(kind.isin(*FOLDER_KINDS), F.lit(False)) & F.lower(path).endswith(".csv")
    given = exports.select("path", "content", kind.alias("kind"), loadable.alias("loaded"), F.sha2("content", 256).alias("digest"))
    known = ledger(spark, out_dir)
    number = (known.agg(F.max("number")).first()[0] or 0) + 1
    load = uuid.uuid4().hex
    same = known.select("path", F.col("digest").alias("known"))
    entries = materialize(spark, given.drop("content").join(same, "path", "left")
                          .where(~F.coalesce(F.col("digest") == F.col("known"), F.lit(False))).drop("known"), "changed_exports")
    changed = exports.join(entries.where("loaded").select("path", "kind"), "path")
    for name in FOLDER_KINDS:
        rows = typed_rows(changed.where(F.col("kind") == name).drop("kind"), name)
        (rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load")
         .parquet(os.path.join(out_dir, name)))
    (entries.withColumns({"load": F.lit(load), "number": F.lit(number).cast("long")})
     .write.mode("append").parquet(os.path.join(out_dir, "ledger")))

    counts = None
    for name in FOLDER_KINDS:
        found = read_loaded(spark, out_dir, name).groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
        counts = found if counts is None else counts.unionByName(found)
    return (given.select("path", "kind", "loaded").join(counts, "path", "left")
            .select("path", "kind", "loaded", F.coalesce("rows", F.lit(0)).alias("rows")))
