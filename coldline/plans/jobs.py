"""Batch jobs that write their results: nightly reports, catalog refresh, exports.

Jobs write under an output folder given by the caller (on a cluster, shared
storage such as the folder named by ``spark.checkpoint.dir``). The nightly
reports, the audit pack and the catalog tables replace earlier output, as those jobs are meant
to; the other jobs refuse to write over an existing folder. Row counts are read
back from what was written, so a job's report describes its output, not its
plan.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.operators import allergens, linkage, production, quality, scores, shelf_life, temperature, timeseries
from coldline.sources.tables import read_table, register_catalog_tables

NIGHTLY_REPORTS = ["yield_analysis", "temperature_report", "shelf_life_risk", "daily_production"]


def _counts(spark: SparkSession, items: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    """One (label, rows) row per item, counted lazily from each frame."""
    out = None
    for name, df in items:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def nightly_compliance_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Compute the four nightly reports, overwrite their folders, count what was written."""
    batches = read_table(spark, tables_dir, "batches")
    logs = read_table(spark, tables_dir, "temperature_logs")
    reports = {
        "yield_analysis": production.yield_analysis(batches),
        "temperature_report": temperature.temperature_report(logs),
        "shelf_life_risk": production.shelf_life_risk(batches),
        "daily_production": production.daily_production(batches),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return _counts(spark, [(name, spark.read.parquet(os.path.join(out_dir, name)))
                           for name in NIGHTLY_REPORTS], "report")


def compliance_tables_refresh(spark: SparkSession, tables_dir: str, database: str,
                              location: str) -> DataFrame:
    """Rebuild the yield, shelf-life risk and daily production tables of a catalog
    database and define the reading-anomaly view; report each object's rows.

    ``location`` is a new folder for this run. The anomalies are written there, and the
    view, which outlives the session, then shows these rows until the next refresh. The
    database is also made there if it does not exist yet.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    register_catalog_tables(spark, tables_dir, database, ["batches", "temperature_logs"])
    batches = spark.table(f"{database}.batches")
    logs = spark.table(f"{database}.temperature_logs")
    tables = {
        "yield_analysis": production.yield_analysis(batches),
        "shelf_life_risk": production.shelf_life_risk_all(batches),
        "daily_production": production.daily_production(batches),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
    anomalies = os.path.join(location, "anomaly_rows")
    timeseries.rolling_anomaly(logs).write.parquet(anomalies)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.temp_anomalies AS SELECT * FROM parquet.`{anomalies}`")
    items = [(name, spark.table(f"{database}.{name}")) for name in [*tables, "temp_anomalies"]]
    counted = _counts(spark, items, "name")
    return counted.select("name", F.when(F.col("name") == "temp_anomalies", "view")
                          .otherwise("table").alias("kind"), "rows")


AUDIT_COLUMNS = "temperature_score double, traceability_score double, overall_score double, " \
                "status string, excursions_30d bigint"


def audit_report(spark: SparkSession, logs: DataFrame, batches: DataFrame,
                 as_of: datetime | str, out_dir: str) -> DataFrame:
    """Write the one-row audit summary as a JSON report and read it back."""
    summary = scores.audit_summary(logs, batches, as_of)
    path = os.path.join(out_dir, "audit_summary")
    summary.coalesce(1).write.json(path)
    return spark.read.schema(AUDIT_COLUMNS).json(path)


def audit_pack(spark: SparkSession, tables_dir: str, as_of: datetime | str, out_dir: str) -> DataFrame:
    """Write every section of the auditor's report for one moment; count the rows of each.

    A later run replaces the sections, empty ones too.
    """
    batches, products, logs = (read_table(spark, tables_dir, t) for t in ("batches", "products", "temperature_logs"))
    sections = {
        "scores": scores.audit_summary(logs, batches, as_of),
        "shelf_life": shelf_life.shelf_life_summary(batches, as_of),
        "excursions": temperature.excursions_flagged(logs, as_of, 30, edge="midnight"),
        "allergen_matrix": allergens.allergen_matrix(products),
        "concessions": shelf_life.concession_batches(batches, products, as_of),
        "recent_batches": production.recent_batches(batches, products, n=15),
    }
    for name, df in sections.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return _counts(spark, [(name, spark.read.schema(df.schema).parquet(os.path.join(out_dir, name)))
                           for name, df in sections.items()], "section")


def recall_notices(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the notices, the stock to quarantine and the requests that affect no batch; return the notices."""
    found = linkage.recall(*[read_table(spark, tables_dir, t) for t in (
        "trace_requests", "batches", "raw_materials", "customer_orders")])
    for name in ("quarantine", "unmatched", "notices"):
        getattr(found, name).write.parquet(os.path.join(out_dir, name))
    return spark.read.schema(found.notices.schema).parquet(os.path.join(out_dir, "notices"))


def validated_batches(spark: SparkSession, batches: DataFrame, out_dir: str) -> DataFrame:
    """Split batches into passing rows and a quarantine carrying their violations.

    Returns the violations read back from the written quarantine.
    """
    judged = quality.with_failures(batches, quality.BATCH_RULES)
    judged.where(F.size("failures") == 0).drop("failures").write.parquet(os.path.join(out_dir, "passed"))
    judged.where(F.size("failures") > 0).write.parquet(os.path.join(out_dir, "quarantine"))
    quarantine = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    return quarantine.select("id", F.inline("failures"))


def export_allergen_matrix(spark: SparkSession, products: DataFrame, out_dir: str,
                           names: list[str] | None = None) -> str:
    """Write the wide allergen matrix (one column per allergen) as CSV with a header.

    Allergen names are case-sensitive, so the write runs with case-sensitive
    column resolution; the setting is restored afterwards.
    """
    names = allergens.allergen_vocabulary(products) if names is None else names
    path = os.path.join(out_dir, "allergen_matrix_csv")
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        wide = allergens.allergen_matrix_wide(products, names)
        wide.write.option("header", True).csv(path)
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    return path


NIGHTLY_COMPLIANCE_REPORTS_SQL = """
SELECT 'yield_analysis' AS report, count(*) AS rows FROM ({yield_analysis})
UNION ALL SELECT 'temperature_report', count(*) FROM ({temperature_report})
UNION ALL SELECT 'shelf_life_risk', count(*) FROM ({shelf_life_risk})
UNION ALL SELECT 'daily_production', count(*) FROM ({daily_production})
""".format(yield_analysis=production.YIELD_ANALYSIS_SQL,
           temperature_report=temperature.TEMPERATURE_REPORT_SQL,
           shelf_life_risk=production.SHELF_LIFE_RISK_SQL,
           daily_production=production.DAILY_PRODUCTION_SQL)

COMPLIANCE_TABLES_REFRESH_SQL = """
SELECT 'yield_analysis' AS name, 'table' AS kind, count(*) AS rows FROM ({yield_analysis})
UNION ALL SELECT 'shelf_life_risk', 'table', count(*) FROM ({shelf_life_risk_all})
UNION ALL SELECT 'daily_production', 'table', count(*) FROM ({daily_production})
UNION ALL SELECT 'temp_anomalies', 'view', count(DISTINCT id) FROM temperature_logs
""".format(yield_analysis=production.YIELD_ANALYSIS_SQL,
           shelf_life_risk_all=production.SHELF_LIFE_RISK_ALL_SQL,
           daily_production=production.DAILY_PRODUCTION_SQL)

AUDIT_PACK_SQL = """
SELECT 'scores' AS section, count(*) AS rows FROM ({scores})
UNION ALL SELECT 'shelf_life', count(*) FROM ({shelf_life})
UNION ALL SELECT 'excursions', excursions_30d FROM ({scores})
UNION ALL SELECT 'allergen_matrix', count(*) FROM ({allergen_matrix})
UNION ALL SELECT 'concessions', count(*) FROM ({concessions})
UNION ALL SELECT 'recent_batches', least(15, count(*)) FROM batches b JOIN products p ON p.id = b.product_id
"""
