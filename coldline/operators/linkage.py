"""Gaps in traceability: broken links, proposed links, supplier balances and recalls.

Codes compare after trimming and upper-casing; blank ones match nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldline.functions.codes import ERP_FACTORY_PATTERN, link_key, link_key_sql
from coldline.functions.numbers import nan_to_null

HELD_STATUSES = ["In Stock", "On Hold"]
SHIPPED_STATUSES = ["Delivered", "In Transit"]
MIN_CODE_LENGTH = 2


def linkage_audit(batches: DataFrame, raw_materials: DataFrame, orders: DataFrame) -> DataFrame:
    """Production records that break a linkage rule, with the names of the rules they break."""
    has_supplier = F.coalesce(link_key(F.col("supplier")).isNotNull(), F.lit(False))
    lots = (raw_materials.where(has_supplier).select(link_key(F.col("batch_code")).alias("_lot"))
            .distinct().withColumn("_known", F.lit(True)))
    shipped = (orders.select(link_key(F.col("production_batch")).alias("_code"))
               .distinct().withColumn("_ordered", F.lit(True)))
    rules = {
        "batch_code": ~F.coalesce(F.col("_code").rlike(ERP_FACTORY_PATTERN), F.lit(False)),
        "raw_material": F.col("_lot").isNull(),
        "supplier_lot": F.col("_lot").isNotNull() & F.col("_known").isNull(),
        "source_date": F.coalesce("harvest_date", "defrost_date", "intake_date").isNull(),
        "customer_order": F.coalesce(F.col("status") == "Despatched", F.lit(False)) & F.col("_ordered").isNull(),
    }
    gaps = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return (batches.select("id", "batch_code", "production_date", "status", "harvest_date", "defrost_date", "intake_date",
                           link_key(F.col("batch_code")).alias("_code"), link_key(F.col("raw_material_batch")).alias("_lot"))
            .join(lots, "_lot", "left").join(shipped, "_code", "left")
            .select("id", "batch_code", "production_date", "status", gaps.alias("gaps"))
            .where(F.size("gaps") > 0))


LINKAGE_AUDIT_SQL = f"""
WITH lots AS (SELECT DISTINCT {link_key_sql('batch_code')} AS k FROM raw_materials WHERE {link_key_sql('supplier')} IS NOT NULL),
shipped AS (SELECT DISTINCT {link_key_sql('production_batch')} AS k FROM customer_orders),
b AS (SELECT *, {link_key_sql('batch_code')} AS code, {link_key_sql('raw_material_batch')} AS lot FROM batches),
g AS (SELECT b.id, batch_code, production_date, status, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(code, '[DF][0-9]{{4}}[A-Z]'), false) THEN 'batch_code' END,
        CASE WHEN lot IS NULL THEN 'raw_material' END,
        CASE WHEN lot IS NOT NULL AND lots.k IS NULL THEN 'supplier_lot' END,
        CASE WHEN coalesce(harvest_date, defrost_date, intake_date) IS NULL THEN 'source_date' END,
        CASE WHEN status = 'Despatched' AND shipped.k IS NULL THEN 'customer_order' END], lambda x: x IS NOT NULL) AS gaps
      FROM b LEFT JOIN lots ON lots.k = lot LEFT JOIN shipped ON shipped.k = code)
SELECT * FROM g WHERE len(gaps) > 0
"""


def raw_material_backfill(batches: DataFrame, raw_materials: DataFrame) -> DataFrame:
    """Propose the missing raw-material link of a batch: its supplier's last intake before production.

    Intakes are reduced to one row per supplier and day, and batches ask once per supplier and
    production day, so that a busy supplier's history stays a short table.
    """
    missing = batches.where(link_key(F.col("raw_material_batch")).isNull()).select("id", "supplier", "production_date")
    first = F.min_by(F.struct(F.col("id").alias("raw_material_id"), F.col("batch_code").alias("proposed_code"),
                              F.col("intake_date")), "id")
    named = link_key(F.col("supplier")).isNotNull()
    intakes = (raw_materials.where(named & F.col("intake_date").isNotNull() & link_key(F.col("batch_code")).isNotNull())
               .groupBy("supplier", F.col("intake_date").alias("day"))
               .agg(first.alias("found"), F.countDistinct(link_key(F.col("batch_code"))).alias("choices")))
    asked = (missing.where(named & F.col("production_date").isNotNull())
             .select("supplier", F.col("production_date").alias("day")).distinct())
    up_to_day = Window.partitionBy("supplier").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = (asked.withColumn("asked", F.lit(True)).unionByName(intakes, allowMissingColumns=True)
               .withColumn("best", F.last(F.when(F.col("found").isNotNull(), F.struct("found", "choices")),
                                          ignorenulls=True).over(up_to_day))
               .where("asked").select("supplier", F.col("day").alias("production_date"), "best"))
    found = F.col("best.found")
    return (missing.join(answers, ["supplier", "production_date"], "left")
            .select("id", found["raw_material_id"].alias("raw_material_id"), found["proposed_code"].alias("proposed_code"),
                    found["intake_date"].alias("intake_date"),
                    F.date_diff("production_date", found["intake_date"]).alias("days_before"),
                    F.coalesce("best.choices", F.lit(0)).cast("long").alias("choices")))


RAW_MATERIAL_BACKFILL_SQL = f"""
WITH b AS (SELECT id, supplier, production_date FROM batches WHERE {link_key_sql('raw_material_batch')} IS NULL),
c AS (SELECT b.id, r.id AS rid, r.batch_code, r.intake_date, b.production_date, {link_key_sql('r.batch_code')} AS k,
             max(r.intake_date) OVER (PARTITION BY b.id) AS latest
      FROM b JOIN raw_materials r ON r.supplier = b.supplier AND r.intake_date <= b.production_date
      WHERE {link_key_sql('r.batch_code')} IS NOT NULL AND {link_key_sql('b.supplier')} IS NOT NULL),
p AS (SELECT id, min(rid) AS rid, arg_min(batch_code, rid) AS code, latest,
             CAST(any_value(production_date) - latest AS INTEGER) AS days_before, count(DISTINCT k) AS choices
      FROM c WHERE intake_date = latest GROUP BY id, latest)
SELECT b.id, p.rid AS raw_material_id, p.code AS proposed_code, p.latest AS intake_date, p.days_before,
       coalesce(p.choices, 0) AS choices
FROM b LEFT JOIN p ON p.id = b.id
"""


def mass_balance_by_supplier(raw_materials: DataFrame, batches: DataFrame) -> DataFrame:
    """Intake against consumption per supplier and month of intake.

    A code belongs to the supplier and month of its first intake, whenever it was consumed;
    codes without an intake have neither. The weights add up to those of all codes.
    """
    intake = (raw_materials.select(link_key(F.col("batch_code")).alias("code"), "supplier", "intake_date", "id",
                                   nan_to_null(F.col("quantity_kg")).alias("kg")).where(F.col("code").isNotNull())
              .groupBy("code").agg(
                  F.min(F.struct(F.col("intake_date").isNull().alias("undated"), "intake_date", "id", "supplier")).alias("first"),
                  F.sum("kg").alias("intake_kg")))
    used = (batches.select(link_key(F.col("raw_material_batch")).alias("code"), nan_to_null(F.col("raw_input_kg")).alias("kg"))
            .where(F.col("code").isNotNull()).groupBy("code").agg(F.sum("kg").alias("used_kg")))
    intake_kg, used_kg = (F.coalesce(F.sum(c), F.lit(0.0)) for c in ("intake_kg", "used_kg"))
    return (intake.join(used, "code", "full")
            .groupBy(F.col("first.supplier").alias("supplier"), F.trunc("first.intake_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("codes"), intake_kg.alias("intake_kg"), used_kg.alias("used_kg"))
            .withColumn("balance_kg", F.col("intake_kg") - F.col("used_kg")))


MASS_BALANCE_BY_SUPPLIER_SQL = f"""
WITH r AS (SELECT {link_key_sql('batch_code')} AS code, supplier, intake_date,
                  CASE WHEN isnan(quantity_kg) THEN NULL ELSE quantity_kg END AS kg,
                  row_number() OVER (PARTITION BY {link_key_sql('batch_code')} ORDER BY intake_date NULLS LAST, id) AS place
           FROM raw_materials),
i AS (SELECT code, max(supplier) FILTER (WHERE place = 1) AS supplier,
             max(intake_date) FILTER (WHERE place = 1) AS intake_date, sum(kg) AS intake_kg
      FROM r WHERE code IS NOT NULL GROUP BY code),
u AS (SELECT {link_key_sql('raw_material_batch')} AS code,
             sum(CASE WHEN isnan(raw_input_kg) THEN NULL ELSE raw_input_kg END) AS used_kg
      FROM batches WHERE {link_key_sql('raw_material_batch')} IS NOT NULL GROUP BY 1)
SELECT supplier, CAST(date_trunc('month', intake_date) AS DATE) AS month, count(*) AS codes,
       coalesce(sum(intake_kg), 0.0) AS intake_kg, coalesce(sum(used_kg), 0.0) AS used_kg,
       coalesce(sum(intake_kg), 0.0) - coalesce(sum(used_kg), 0.0) AS balance_kg
FROM i FULL JOIN u ON u.code = i.code GROUP BY ALL
"""


@dataclass(frozen=True)
class Recall:
    """What follows from a table of requested codes."""

    notices: DataFrame
    quarantine: DataFrame
    unmatched: DataFrame


def recall(requests: DataFrame, batches: DataFrame, raw_materials: DataFrame, orders: DataFrame) -> Recall:
    """Customers to notify, stock to quarantine, and requests that affect no batch.

    A code names the batches that carry it or, if none does and it is an intake code, those
    made from it. Each different code is looked up once, and orders are summed up per batch
    code and customer before they meet the requests.
    """
    asked = requests.select("request_id", "code", link_key(F.col("code")).alias("key"))
    keys = asked.where(F.length("key") >= MIN_CODE_LENGTH).select("key").distinct()
    made = batches.select("id", link_key(F.col("batch_code")).alias("batch"), "batch_code",
                          link_key(F.col("raw_material_batch")).alias("lot"), "status", "stock_kg")
    carried = keys.join(made.withColumn("key", F.col("batch")), "key")
    intakes = raw_materials.select(link_key(F.col("batch_code")).alias("key"))
    consumed = (keys.join(made.select(F.col("batch").alias("key")), "key", "left_anti").join(intakes, "key", "left_semi")
                .join(made.withColumn("key", F.col("lot")), "key"))
    affected = carried.unionByName(consumed)

    sold = (orders.where(F.col("status").isin(SHIPPED_STATUSES))
            .groupBy(link_key(F.col("production_batch")).alias("batch"), "customer")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(nan_to_null(F.col("quantity_kg"))).alias("kg"),
                 F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    per_key = (affected.select("key", "batch").distinct().join(sold, "batch").groupBy("key", "customer")
               .agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("kg"), F.lit(0.0)).alias("quantity_kg"),
                    F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date")))
    notices = asked.join(per_key, "key").select("request_id", "code", "customer", "orders", "quantity_kg",
                                                "first_order_date", "last_order_date")
    held = affected.where(F.col("status").isin(HELD_STATUSES)).select(
        "key", F.col("id").alias("batch_id"), "batch_code", "status", "stock_kg")
    return Recall(notices, asked.join(held, "key").drop("key"),
                  asked.join(affected.select("key").distinct(), "key", "left_anti").drop("key"))


RECALL_NOTICES_SQL = f"""
WITH q AS (SELECT request_id, code, {link_key_sql('code')} AS k FROM trace_requests),
b AS (SELECT {link_key_sql('batch_code')} AS batch, {link_key_sql('raw_material_batch')} AS lot FROM batches),
a AS (SELECT DISTINCT q.request_id, q.code, b.batch FROM q JOIN b ON b.batch = q.k WHERE length(q.k) >= 2
      UNION
      SELECT q.request_id, q.code, b.batch FROM q JOIN b ON b.lot = q.k
      WHERE length(q.k) >= 2 AND q.k NOT IN (SELECT batch FROM b WHERE batch IS NOT NULL)
        AND q.k IN (SELECT {link_key_sql('batch_code')} FROM raw_materials))
SELECT request_id, a.code, o.customer, count(*) AS orders,
       coalesce(sum(CASE WHEN isnan(quantity_kg) THEN NULL ELSE quantity_kg END), 0.0) AS quantity_kg,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM a JOIN customer_orders o ON {link_key_sql('o.production_batch')} = a.batch
WHERE o.status IN ('Delivered', 'In Transit')
GROUP BY request_id, a.code, o.customer
"""
