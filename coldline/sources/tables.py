"""Table sources: parquet folders with declared schemas, catalog tables.

A tables folder holds one ``<name>.parquet`` per table. Readers attach the
declared schema, so Spark prunes columns and pushes filters into the parquet
scan, and no job pays for schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coldline.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of a tables folder with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_complete_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but fails if the file lacks a declared column.

    A declared column that a file lacks reads as NULL, which would silently switch off what
    depends on it, such as temperature limits.
    """
    df = read_table(spark, tables_dir, name)
    missing = set(df.columns) - set(spark.read.parquet(table_path(tables_dir, name)).columns)
    if missing:
        raise ValueError(f"table {name!r} lacks the columns {sorted(missing)}")
    return df


def register_catalog_tables(spark: SparkSession, tables_dir: str, database: str,
                            names: list[str]) -> None:
    """Expose parquet tables as external tables of a catalog database.

    A table that is already there is pointed at this folder; no data is touched.
    """
    for name in names:
        qualified = f"{database}.{name}"
        if not spark.catalog.tableExists(qualified):
            spark.catalog.createTable(qualified, path=table_path(tables_dir, name),
                                      source="parquet", schema=TABLES[name])
        else:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{table_path(tables_dir, name)}'")
            spark.catalog.refreshTable(qualified)
