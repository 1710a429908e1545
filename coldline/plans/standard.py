"""Standard runs of every report over a tables folder.

Each function takes ``(spark, tables_dir)``, reads the tables it needs with
their declared schemas and returns the lazy result. Time-dependent reports are
run as of :data:`REPORT_AS_OF`, the close of the reporting day; callers who
need another instant call the operators directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coldline.functions import codes
from coldline.operators import (allergens, erp, linkage, monitoring, production, quality, questions, retrieval,
                                scores, shelf_life, signals, temperature, timeseries, trace)
from coldline.plans import anonymise, export_tables, jobs
from coldline.session import run_folder, shared_folder
from coldline.sources.tables import read_complete_table, read_table, table_path
from coldline.streaming import streams

REPORT_AS_OF = "2025-12-31T12:00:00+00:00"
TREND_LOCATION = "Zone A"
ALLERGEN_SEARCH_TERM = "nuts"
FEFO_CERTIFICATION = "GG"
# The service dashboards look back one day from the report instant.
SIGNALS_WINDOW_SECONDS = 86_400
CATALOG_DATABASE = "compliance"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Production

def yield_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.yield_analysis(_t(spark, tables_dir, "batches"))


def yield_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.yield_summary(_t(spark, tables_dir, "batches"))


def daily_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.daily_production(_t(spark, tables_dir, "batches"))


def shelf_life_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.shelf_life_risk(_t(spark, tables_dir, "batches"))


def shelf_life_risk_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.shelf_life_risk_all(_t(spark, tables_dir, "batches"))


def batch_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.batch_listing(_t(spark, tables_dir, "batches"))


def recent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.recent_batches(_t(spark, tables_dir, "batches"),
                                     _t(spark, tables_dir, "products"))


def weight_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.weight_variance(_t(spark, tables_dir, "batches"))


# Temperature

def temperature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.temperature_report(_t(spark, tables_dir, "temperature_logs"))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.latest_readings(_t(spark, tables_dir, "temperature_logs"))


def reading_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.reading_status(_t(spark, tables_dir, "temperature_logs"),
                                      _t(spark, tables_dir, "thresholds"))


def excursions_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.excursions_by_threshold(_t(spark, tables_dir, "temperature_logs"),
                                               _t(spark, tables_dir, "thresholds"), REPORT_AS_OF)


def excursions_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.excursions_flagged(_t(spark, tables_dir, "temperature_logs"), REPORT_AS_OF)


def temperature_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.temperature_listing(_t(spark, tables_dir, "temperature_logs"))


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.temperature_trend(_t(spark, tables_dir, "temperature_logs"),
                                         TREND_LOCATION, REPORT_AS_OF)


def temperature_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.temperature_compliance(_t(spark, tables_dir, "temperature_logs"),
                                              _t(spark, tables_dir, "thresholds"), REPORT_AS_OF)


def temperature_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.temperature_score(_t(spark, tables_dir, "temperature_logs"), REPORT_AS_OF)


# Time series

def rolling_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.rolling_zscore(_t(spark, tables_dir, "temperature_logs"))


def rolling_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.rolling_anomaly(_t(spark, tables_dir, "temperature_logs"))


def excursion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.excursion_events(_t(spark, tables_dir, "temperature_logs"),
                                       _t(spark, tables_dir, "thresholds"))


def sustained_excursions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.sustained_excursions(excursion_events(spark, tables_dir))


def forecast_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.forecast_trend(_t(spark, tables_dir, "temperature_logs"), REPORT_AS_OF)


# Traceability

def traceability_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _t(spark, tables_dir, "batches")
    return trace.traceability_score(b, "all_time").unionByName(
        trace.traceability_score(b, "dashboard", REPORT_AS_OF))


def mass_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trace.mass_balance(_t(spark, tables_dir, "raw_materials"),
                              _t(spark, tables_dir, "batches"))


def certification_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trace.certification_mismatch(_t(spark, tables_dir, "batches"),
                                        _t(spark, tables_dir, "products"))


def golden_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trace.golden_rule_violations(_t(spark, tables_dir, "batches"),
                                        _t(spark, tables_dir, "products"))


# Shelf life

def fefo_despatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.fefo_despatch(_t(spark, tables_dir, "batches"),
                                    _t(spark, tables_dir, "products"), REPORT_AS_OF)


def fefo_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.fefo_filtered(_t(spark, tables_dir, "batches"),
                                    _t(spark, tables_dir, "products"), REPORT_AS_OF,
                                    certification=FEFO_CERTIFICATION)


def fefo_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.fefo_kpis(fefo_despatch(spark, tables_dir))


def expiring_soon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.expiring_soon(_t(spark, tables_dir, "batches"),
                                    _t(spark, tables_dir, "products"), REPORT_AS_OF)


def expired_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.expired_batches(_t(spark, tables_dir, "batches"),
                                      _t(spark, tables_dir, "products"), REPORT_AS_OF)


def concession_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.concession_records(_t(spark, tables_dir, "concessions"),
                                         _t(spark, tables_dir, "products"), REPORT_AS_OF)


def concession_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.concession_batches(_t(spark, tables_dir, "batches"),
                                         _t(spark, tables_dir, "products"), REPORT_AS_OF)


def use_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.use_by_rules(_t(spark, tables_dir, "batches"),
                                   _t(spark, tables_dir, "products"))


def stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.stock_alerts(_t(spark, tables_dir, "batches"))


def shelf_life_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shelf_life.shelf_life_summary(_t(spark, tables_dir, "batches"), REPORT_AS_OF)


# Scores

def overall_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.overall_score(_t(spark, tables_dir, "temperature_logs"),
                                _t(spark, tables_dir, "thresholds"),
                                _t(spark, tables_dir, "batches"), REPORT_AS_OF)


def slo_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.slo_status(_t(spark, tables_dir, "temperature_logs"),
                             _t(spark, tables_dir, "batches"), REPORT_AS_OF)


# Allergens

def allergen_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allergens.allergen_list(_t(spark, tables_dir, "products"))


def allergen_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form matrix; the wide matrix is exported as CSV alongside."""
    products = _t(spark, tables_dir, "products")
    names = allergens.allergen_vocabulary(products)
    jobs.export_allergen_matrix(spark, products, run_folder(spark, "allergen_matrix"), names)
    return allergens.allergen_matrix(products, names)


def allergen_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allergens.allergen_summary(_t(spark, tables_dir, "products"))


def products_with_allergen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allergens.products_with_allergen(_t(spark, tables_dir, "products"),
                                            ALLERGEN_SEARCH_TERM)


def allergen_changeover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allergens.allergen_changeover(_t(spark, tables_dir, "batches"),
                                         _t(spark, tables_dir, "products"))


# Codes

def decode_batch_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.decode_batch_codes(_t(spark, tables_dir, "batches"))


def detect_code_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.detect_code_formats(_t(spark, tables_dir, "batches"),
                                     _t(spark, tables_dir, "raw_materials"),
                                     _t(spark, tables_dir, "customer_orders"))


def encode_julian(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.encode_julian(_t(spark, tables_dir, "batches"))


# Data quality

def validate_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations, read back from the quarantine written next to the passing rows."""
    return jobs.validated_batches(spark, _t(spark, tables_dir, "batches"),
                                  run_folder(spark, "validated_batches"))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_readings(_t(spark, tables_dir, "temperature_logs"), REPORT_AS_OF)


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _t(spark, tables_dir, "batches")
    t = _t(spark, tables_dir, "temperature_logs")
    return quality.validation_summary([
        ("batches", b, quality.validate_batches(b)),
        ("temperature_logs", t, quality.validate_readings(t, REPORT_AS_OF))])


# ERP exports

def erp_file_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erp.erp_file_format(_t(spark, tables_dir, "erp_exports"))


def erp_report_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erp.erp_report_metadata(_t(spark, tables_dir, "erp_exports"))


def erp_report_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erp.erp_report_layout(_t(spark, tables_dir, "erp_exports"))


# Questions and procedures

def question_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.question_intent(_t(spark, tables_dir, "questions"))


def intent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.intent_counts(_t(spark, tables_dir, "questions"))


def sop_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrieval.sop_index(_t(spark, tables_dir, "sop_documents"))


def sop_naive_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrieval.sop_naive_search(_t(spark, tables_dir, "sop_documents"),
                                      _t(spark, tables_dir, "questions"))


def sop_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrieval.sop_search_snippets(_t(spark, tables_dir, "sop_documents"),
                                         _t(spark, tables_dir, "questions"))


# Service signals

def golden_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.golden_signals(_t(spark, tables_dir, "request_log"), REPORT_AS_OF,
                                  SIGNALS_WINDOW_SECONDS)


def golden_signals_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.golden_signals_by_route(_t(spark, tables_dir, "request_log"), REPORT_AS_OF,
                                           SIGNALS_WINDOW_SECONDS)


def error_rate_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.error_rate_alarms(_t(spark, tables_dir, "request_log"))


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.latency_percentiles_approx(_t(spark, tables_dir, "request_log"))


# Streams (run to completion over the tables as they stand)

def golden_signals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = streams.stream_folders(run_folder(spark, "golden_signals_stream"))
    source, options = streams.file_source(spark, table_path(tables_dir, "request_log"))
    streams.run_available(streams.start_golden_signals(
        spark, source, f["store"], f["table"], f["checkpoint"], available_now=True,
        **options))
    return streams.read_golden_signals(spark, f["table"])


def reading_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = streams.stream_folders(run_folder(spark, "reading_ingest_stream"))
    source, options = streams.file_source(spark, table_path(tables_dir, "temperature_logs"))
    streams.run_available(streams.start_reading_ingest(
        spark, source, f["table"], f["checkpoint"], available_now=True,
        **options))
    return streams.read_output(spark, f["table"], "id long, location string, temperature double, recorded_at timestamp, recorded_by string, "
                               "is_excursion boolean, received_at timestamp, lateness_seconds long")


def excursion_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = streams.stream_folders(run_folder(spark, "excursion_alert_stream"))
    source, options = streams.file_source(spark, table_path(tables_dir, "temperature_logs"))
    streams.run_available(streams.start_excursion_alerts(
        spark, source, _t(spark, tables_dir, "thresholds"), f["table"], f["checkpoint"],
        available_now=True, **options))
    return streams.read_output(spark, f["table"], "id long, location string, temperature double, recorded_at timestamp, threshold_min double, "
                               "threshold_max double, severity string")


# Jobs

def nightly_compliance_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.nightly_compliance_reports(spark, tables_dir,
                                           os.path.join(shared_folder(spark), "nightly_compliance_reports"))


def compliance_tables_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.compliance_tables_refresh(spark, tables_dir, CATALOG_DATABASE, run_folder(spark, "catalog"))


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.audit_report(spark, _t(spark, tables_dir, "temperature_logs"),
                             _t(spark, tables_dir, "batches"), REPORT_AS_OF,
                             run_folder(spark, "audit_summary"))


def erp_normalised_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erp.erp_normalised_values(_t(spark, tables_dir, "erp_exports"))


def erp_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erp.erp_required_columns(_t(spark, tables_dir, "erp_exports"))


def erp_header_mapping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erp.erp_header_mapping(_t(spark, tables_dir, "erp_exports"))


def upload_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erp.upload_feedback(_t(spark, tables_dir, "erp_exports"))


def validate_allergens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_allergens(_t(spark, tables_dir, "products"))


def sop_tfidf_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrieval.sop_tfidf_search(_t(spark, tables_dir, "sop_documents"),
                                      _t(spark, tables_dir, "questions"))


# Monitoring, linkage and exchange

def monitoring_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.monitoring_gaps(_t(spark, tables_dir, "temperature_logs"), _t(spark, tables_dir, "thresholds"),
                                      REPORT_AS_OF)


def limit_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.limit_problems(_t(spark, tables_dir, "temperature_logs"), _t(spark, tables_dir, "thresholds"))


def rolling_service_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.rolling_service_level(_t(spark, tables_dir, "temperature_logs"))


def reading_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.reading_drift(_t(spark, tables_dir, "temperature_logs"))


def excursion_batch_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    thresholds = read_complete_table(spark, tables_dir, "thresholds")
    events = timeseries.excursion_events(_t(spark, tables_dir, "temperature_logs"), thresholds)
    return monitoring.excursion_batch_review(_t(spark, tables_dir, "batches"), _t(spark, tables_dir, "products"), events)


def yield_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.yield_waterfall(_t(spark, tables_dir, "batches"))


def linkage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linkage.linkage_audit(_t(spark, tables_dir, "batches"), _t(spark, tables_dir, "raw_materials"),
                                 _t(spark, tables_dir, "customer_orders"))


def raw_material_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linkage.raw_material_backfill(_t(spark, tables_dir, "batches"), _t(spark, tables_dir, "raw_materials"))


def mass_balance_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linkage.mass_balance_by_supplier(_t(spark, tables_dir, "raw_materials"), _t(spark, tables_dir, "batches"))


def document_titles_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrieval.document_changes(_t(spark, tables_dir, "sop_documents_earlier"), _t(spark, tables_dir, "sop_documents"))


def recall_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.recall_notices(spark, tables_dir, run_folder(spark, "recall"))


def audit_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.audit_pack(spark, tables_dir, REPORT_AS_OF, os.path.join(shared_folder(spark), "audit_pack"))


def anonymised_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anonymise.anonymised_export(spark, tables_dir, os.path.join(shared_folder(spark), "anonymised"))


def erp_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_tables.load_exports(spark, _t(spark, tables_dir, "erp_exports"), run_folder(spark, "erp_tables"))
