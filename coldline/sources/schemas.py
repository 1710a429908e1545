"""Declared schemas of the compliance tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file with a drifted type fails at the scan rather than deep inside a join.
Dates are DATE, instants are TIMESTAMP (UTC), keys are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_DT, _TS, _BIN = T.DateType(), T.TimestampType(), T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _struct(
    ("id", _L), ("code", _S), ("name", _S), ("species", _S), ("category", _S),
    ("product_type", _S), ("shelf_life_type", _S), ("shelf_life_days", _I),
    ("storage_zone", _S), ("certification", _S), ("allergens", _S),
    ("image_url", _S), ("customer", _S),
)

THRESHOLDS = _struct(
    ("location", _S), ("min_t", _D), ("max_t", _D), ("category", _S), ("description", _S),
)

BATCHES = _struct(
    ("id", _L), ("batch_code", _S), ("batch_no", _S), ("run_number", _S), ("product_id", _L),
    ("intake_date", _DT), ("production_date", _DT), ("pack_date", _DT), ("tag_use_by", _DT),
    ("label_use_by", _DT), ("plan_use_by", _DT), ("use_by_date", _DT), ("harvest_date", _DT),
    ("defrost_date", _DT), ("age_days", _I), ("life_days", _I), ("raw_material_batch", _S),
    ("trace_id", _S), ("rm_certification", _S), ("supplier", _S), ("raw_input_kg", _D),
    ("finished_output_kg", _D), ("waste_kg", _D), ("yield_pct", _D), ("line_number", _I),
    ("shift", _S), ("operator", _S), ("stock_location", _S), ("stock_kg", _D),
    ("stock_units", _I), ("status", _S), ("process_status", _S), ("alert_flag", _B),
    ("concession_required", _B), ("concession_reason", _S), ("concession_approved_by", _S),
    ("concession_approved_date", _DT),
)

RAW_MATERIALS = _struct(
    ("id", _L), ("batch_code", _S), ("supplier", _S), ("intake_date", _DT),
    ("quantity_kg", _D), ("expiry_date", _DT), ("temperature_on_arrival", _D),
    ("product_name", _S),
)

CONCESSIONS = _struct(
    ("id", _L), ("batch_code", _S), ("product_id", _L), ("reason", _S), ("pack_date", _DT),
    ("original_use_by", _DT), ("extended_use_by", _DT), ("approved_by", _S),
    ("approved_date", _DT), ("status", _S),
)

CUSTOMER_ORDERS = _struct(
    ("id", _L), ("customer", _S), ("product_id", _L), ("production_batch", _S),
    ("quantity_kg", _D), ("order_date", _DT), ("delivery_date", _DT), ("status", _S),
)

TEMPERATURE_LOGS = _struct(
    ("id", _L), ("location", _S), ("temperature", _D), ("recorded_at", _TS),
    ("recorded_by", _S), ("is_excursion", _B), ("received_at", _TS),
)

REQUEST_LOG = _struct(
    ("request_id", _L), ("ts", _TS), ("route", _S), ("duration_ms", _D), ("status_code", _I),
)

SOP_DOCUMENTS = _struct(("path", _S), ("body", _S), ("modified_at", _TS))

ERP_EXPORTS = _struct(("path", _S), ("modified_at", _TS), ("length", _L), ("content", _BIN))

QUESTIONS = _struct(("question_id", _L), ("asked_at", _TS), ("question", _S))

TRACE_REQUESTS = _struct(
    ("request_id", _L), ("requested_at", _TS), ("requested_by", _S), ("reason", _S), ("code", _S),
)

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "thresholds": THRESHOLDS,
    "batches": BATCHES,
    "raw_materials": RAW_MATERIALS,
    "concessions": CONCESSIONS,
    "customer_orders": CUSTOMER_ORDERS,
    "temperature_logs": TEMPERATURE_LOGS,
    "request_log": REQUEST_LOG,
    "sop_documents": SOP_DOCUMENTS,
    "sop_documents_earlier": SOP_DOCUMENTS,
    "erp_exports": ERP_EXPORTS,
    "questions": QUESTIONS,
    "trace_requests": TRACE_REQUESTS,
}
