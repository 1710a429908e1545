"""Shelf life: FEFO despatch, expiry windows, concessions, use-by rules.

Days left are whole days from ``as_of`` to midnight (UTC) of the use-by date,
truncated toward zero, so a use-by of tomorrow seen at noon gives 0.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldline.functions.numbers import count_if, pct
from coldline.functions.times import as_of_date, date_in_last_days, whole_days_until

# Label and tag life rules: tag = harvest + 19 days for fresh product,
# (defrost or intake) + 11 days for defrosted product.
FRESH_TAG_DAYS, DEFROST_TAG_DAYS = 19, 11
RANK_BLOCK = 1 << 16


def _products(products: DataFrame, **renames: str) -> DataFrame:
    cols = [F.col("id").alias("product_id")] + [F.col(src).alias(dst) for dst, src in renames.items()]
    return products.select(*cols)


def sequential_rank(df: DataFrame, buckets: list[Column], within: list[Column]) -> DataFrame:
    """Add ``fefo_rank`` 1..n in the order (buckets..., within...) without one global task.

    ``buckets`` are non-null ascending sort keys that cut the order into
    blocks; rows are numbered inside their block, and each block's offset is a
    running total over the small table of block sizes.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    rows = df
    for name, col in zip(names, buckets):
        rows = rows.withColumn(name, col)
    rows = rows.withColumn("_rn", F.row_number().over(Window.partitionBy(*names).orderBy(*within)))
    sizes = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (rows.join(offsets, names)
            .withColumn("fefo_rank", (F.col("_off") + F.col("_rn")).cast("int"))
            .drop(*names, "_rn", "_off"))


def urgency(days_left: Column) -> Column:
    return (F.when(days_left <= 0, "EXPIRED").when(days_left <= 2, "RED")
            .when(days_left <= 5, "AMBER").otherwise("GREEN"))


def action(days_left: Column) -> Column:
    return (F.when(days_left <= 1, "CONCESSION REQUIRED").when(days_left <= 3, "SHIP TODAY")
            .otherwise(""))


FEFO_COLUMNS = ["fefo_rank", "id", "batch_code", "product", "species", "shelf_life_type",
                "certification", "first_available_date", "use_by_date", "days_left",
                "stock_location", "stock_kg", "stock_units", "alert_flag", "urgency", "action"]


def fefo_despatch(batches: DataFrame, products: DataFrame, as_of: datetime | str) -> DataFrame:
    """First-expired-first-out list of stock on hand with urgency and action."""
    p = _products(products, product="name", species="species",
                  shelf_life_type="shelf_life_type", certification="certification")
    stock = (batches.where((F.col("status") == "In Stock") & (F.col("stock_kg") > 0))
             .join(p, "product_id")
             .withColumn("days_left", whole_days_until(F.col("use_by_date"), as_of))
             .withColumn("urgency", urgency(F.col("days_left")))
             .withColumn("action", action(F.col("days_left")))
             .withColumn("first_available_date",
                         F.coalesce("harvest_date", "defrost_date", "intake_date")))
    ranked = sequential_rank(
        stock,
        buckets=[F.when(F.col("shelf_life_type") == "standard", 0).otherwise(1),
                 F.coalesce(F.unix_date("use_by_date"), F.lit(-(1 << 30))),
                 F.floor(F.col("id") / RANK_BLOCK)],
        within=[F.col("id")])
    return ranked.select(*FEFO_COLUMNS)


FEFO_DESPATCH_SQL = """
WITH s AS (
  SELECT b.*, p.name AS product, p.species, p.shelf_life_type, p.certification,
         CAST(trunc((epoch_us(CAST(b.use_by_date AS TIMESTAMP)) - epoch_us({as_of})) / 86400000000.0)
              AS INTEGER) AS days_left
  FROM batches b JOIN products p ON p.id = b.product_id
  WHERE b.status = 'In Stock' AND b.stock_kg > 0)
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN shelf_life_type = 'standard' THEN 0 ELSE 1 END,
                                        use_by_date ASC NULLS FIRST, id) AS INTEGER) AS fefo_rank,
       id, batch_code, product, species, shelf_life_type, certification,
       coalesce(harvest_date, defrost_date, intake_date) AS first_available_date, use_by_date,
       days_left, stock_location, stock_kg, stock_units, alert_flag,
       CASE WHEN days_left <= 0 THEN 'EXPIRED' WHEN days_left <= 2 THEN 'RED'
            WHEN days_left <= 5 THEN 'AMBER' ELSE 'GREEN' END AS urgency,
       CASE WHEN days_left <= 1 THEN 'CONCESSION REQUIRED' WHEN days_left <= 3 THEN 'SHIP TODAY'
            ELSE '' END AS action
FROM s
"""


def fefo_filtered(batches: DataFrame, products: DataFrame, as_of: datetime | str,
                  species: str = "All", location: str = "All",
                  certification: str = "All") -> DataFrame:
    """FEFO rows narrowed by species, stock location and certification ('All' = any)."""
    rows = fefo_despatch(batches, products, as_of)
    for column, value in (("species", species), ("stock_location", location),
                          ("certification", certification)):
        if value != "All":
            rows = rows.where(F.col(column) == F.lit(value))
    return rows.select("fefo_rank", "id", "batch_code", "species", "stock_location",
                       "certification", "days_left", "urgency", "action")


def fefo_kpis(fefo: DataFrame) -> DataFrame:
    """Headline counts of a FEFO list."""
    return fefo.agg(
        count_if(F.col("action") == "CONCESSION REQUIRED").alias("concessions_needed"),
        count_if(F.col("action") == "SHIP TODAY").alias("ship_today"),
        count_if(F.col("urgency") == "EXPIRED").alias("expired"),
        count_if(F.col("urgency") == "RED").alias("red"),
        count_if(F.col("urgency") == "AMBER").alias("amber"),
        count_if(F.col("urgency") == "GREEN").alias("green"),
        F.coalesce(F.round(F.sum("stock_kg"), 0), F.lit(0.0)).alias("total_kg"))


def expiring_soon(batches: DataFrame, products: DataFrame, as_of: datetime | str,
                  days: int = 3) -> DataFrame:
    """Batches whose use-by date falls between today and ``days`` days ahead."""
    today = as_of_date(as_of)
    p = _products(products, product_name="name", product_type="product_type",
                  shelf_life_days="shelf_life_days")
    return (batches.where((F.col("use_by_date") >= F.lit(today))
                          & (F.col("use_by_date") <= F.lit(today + timedelta(days=days))))
            .join(p, "product_id")
            .select("id", "batch_code", "pack_date", "use_by_date", "product_name",
                    "product_type", "shelf_life_days", "finished_output_kg",
                    whole_days_until(F.col("use_by_date"), as_of).alias("days_remaining"),
                    "concession_required"))


EXPIRING_SOON_SQL = """
SELECT b.id, b.batch_code, b.pack_date, b.use_by_date, p.name AS product_name, p.product_type,
       p.shelf_life_days, b.finished_output_kg,
       CAST(trunc((epoch_us(CAST(b.use_by_date AS TIMESTAMP)) - epoch_us({as_of})) / 86400000000.0)
            AS INTEGER) AS days_remaining,
       b.concession_required
FROM batches b JOIN products p ON p.id = b.product_id
WHERE b.use_by_date >= {today} AND b.use_by_date <= {today} + {days}
"""


def expired_batches(batches: DataFrame, products: DataFrame, as_of: datetime | str,
                    recent_days: int = 14) -> DataFrame:
    """Batches produced in the last two weeks that are already past their use-by."""
    today = as_of_date(as_of)
    p = _products(products, product_name="name", product_type="product_type")
    return (batches.where((F.col("use_by_date") < F.lit(today))
                          & (F.col("production_date") >= F.lit(today - timedelta(days=recent_days))))
            .join(p, "product_id")
            .select("id", "batch_code", "pack_date", "use_by_date", "product_name",
                    "product_type",
                    (-whole_days_until(F.col("use_by_date"), as_of)).cast("int").alias("days_overdue"),
                    "concession_required", "concession_reason"))


EXPIRED_BATCHES_SQL = """
SELECT b.id, b.batch_code, b.pack_date, b.use_by_date, p.name AS product_name, p.product_type,
       CAST(trunc((epoch_us({as_of}) - epoch_us(CAST(b.use_by_date AS TIMESTAMP))) / 86400000000.0)
            AS INTEGER) AS days_overdue,
       b.concession_required, b.concession_reason
FROM batches b JOIN products p ON p.id = b.product_id
WHERE b.use_by_date < {today} AND b.production_date >= {today} - 14
"""


def concession_records(concessions: DataFrame, products: DataFrame, as_of: datetime | str,
                       days: int = 30) -> DataFrame:
    """Concession records approved within the last ``days`` days."""
    p = _products(products, product_name="name")
    return (concessions.where(date_in_last_days(F.col("approved_date"), as_of, days))
            .join(p, "product_id")
            .select("id", "batch_code", "reason", "pack_date", "original_use_by",
                    "extended_use_by", "approved_by", "approved_date", "status", "product_name"))


CONCESSION_RECORDS_SQL = """
SELECT c.id, c.batch_code, c.reason, c.pack_date, c.original_use_by, c.extended_use_by,
       c.approved_by, c.approved_date, c.status, p.name AS product_name
FROM concessions c JOIN products p ON p.id = c.product_id
WHERE c.approved_date >= {first_day} AND c.approved_date <= {today}
"""


def concession_batches(batches: DataFrame, products: DataFrame, as_of: datetime | str,
                       days: int = 30) -> DataFrame:
    """Recent batches flagged as needing a concession, with tag and plan use-by."""
    p = _products(products, product_name="name")
    return (batches.where(F.col("concession_required")
                          & date_in_last_days(F.col("production_date"), as_of, days))
            .join(p, "product_id")
            .select("id", "batch_code", "product_name", "production_date", "tag_use_by",
                    "plan_use_by",
                    F.datediff("plan_use_by", "tag_use_by").alias("days_extended"),
                    "concession_reason", "concession_approved_by"))


CONCESSION_BATCHES_SQL = """
SELECT b.id, b.batch_code, p.name AS product_name, b.production_date, b.tag_use_by, b.plan_use_by,
       CAST(b.plan_use_by - b.tag_use_by AS INTEGER) AS days_extended,
       b.concession_reason, b.concession_approved_by
FROM batches b JOIN products p ON p.id = b.product_id
WHERE b.concession_required AND b.production_date >= {first_day} AND b.production_date <= {today}
"""


def use_by_rules(batches: DataFrame, products: DataFrame) -> DataFrame:
    """Recompute tag, label and effective use-by dates and the concession rule."""
    p = _products(products, product_type="product_type", shelf_life_days="shelf_life_days")
    ptype = F.col("product_type")
    tag = (F.when(ptype == "fresh", F.date_add("harvest_date", FRESH_TAG_DAYS))
           .when(ptype == "defrost",
                 F.date_add(F.coalesce("defrost_date", "intake_date"), DEFROST_TAG_DAYS)))
    label = F.date_add("pack_date", F.col("shelf_life_days"))
    return (batches.join(p, "product_id")
            .withColumn("expected_tag", tag)
            .withColumn("expected_label", label)
            .withColumn("expected_use_by", F.least("expected_tag", "expected_label"))
            .select("id", "expected_tag", "expected_label", "expected_use_by",
                    (F.col("plan_use_by") > F.col("tag_use_by")).alias("needs_concession"),
                    (F.col("use_by_date") == F.col("expected_use_by")).alias("use_by_matches")))


USE_BY_RULES_SQL = """
WITH r AS (
  SELECT b.*, CASE WHEN p.product_type = 'fresh' THEN b.harvest_date + 19
                   WHEN p.product_type = 'defrost' THEN coalesce(b.defrost_date, b.intake_date) + 11
              END AS expected_tag,
         b.pack_date + p.shelf_life_days AS expected_label
  FROM batches b JOIN products p ON p.id = b.product_id)
SELECT id, CAST(expected_tag AS DATE) AS expected_tag, CAST(expected_label AS DATE) AS expected_label,
       CAST(CASE WHEN expected_tag IS NULL THEN expected_label WHEN expected_label IS NULL THEN expected_tag
                 ELSE least(expected_tag, expected_label) END AS DATE) AS expected_use_by,
       plan_use_by > tag_use_by AS needs_concession,
       use_by_date = CASE WHEN expected_tag IS NULL THEN expected_label
                          WHEN expected_label IS NULL THEN expected_tag
                          ELSE least(expected_tag, expected_label) END AS use_by_matches
FROM r
"""


def stock_alerts(batches: DataFrame, max_remaining: int = 3) -> DataFrame:
    """Young stock on hand with three days of life or less, against the stored flag."""
    remaining = F.col("life_days") - F.col("age_days")
    return (batches.where((F.col("status") == "In Stock") & F.col("age_days").between(0, 5)
                          & (remaining <= max_remaining))
            .select("id", "batch_code", "age_days", "life_days",
                    remaining.alias("remaining_days"), F.col("alert_flag").alias("stored_alert")))


STOCK_ALERTS_SQL = """
SELECT id, batch_code, age_days, life_days, life_days - age_days AS remaining_days,
       alert_flag AS stored_alert
FROM batches
WHERE status = 'In Stock' AND age_days BETWEEN 0 AND 5 AND life_days - age_days <= 3
"""


def shelf_life_summary(batches: DataFrame, as_of: datetime | str, days: int = 30) -> DataFrame:
    """Batches of the last 30 days: total, concessions, within spec and percentage."""
    rows = batches.where(date_in_last_days(F.col("production_date"), as_of, days))
    return (rows.agg(F.count(F.lit(1)).alias("total_batches"),
                     count_if(F.col("concession_required")).alias("concessions"))
            .withColumn("within_spec", F.col("total_batches") - F.col("concessions"))
            .withColumn("compliance_pct",
                        pct(F.col("within_spec"), F.col("total_batches"), 1, empty=100.0)))


SHELF_LIFE_SUMMARY_SQL = """
SELECT count(*) AS total_batches,
       CAST(count(*) FILTER (WHERE concession_required) AS BIGINT) AS concessions,
       count(*) - count(*) FILTER (WHERE concession_required) AS within_spec,
       coalesce(round((count(*) - count(*) FILTER (WHERE concession_required)) * 100.0
                      / nullif(count(*), 0), 1), 100.0) AS compliance_pct
FROM batches WHERE production_date >= {first_day} AND production_date <= {today}
"""

FEFO_KPIS_SQL = """
WITH f AS ({fefo})
SELECT CAST(count(*) FILTER (WHERE action = 'CONCESSION REQUIRED') AS BIGINT) AS concessions_needed,
       CAST(count(*) FILTER (WHERE action = 'SHIP TODAY') AS BIGINT) AS ship_today,
       CAST(count(*) FILTER (WHERE urgency = 'EXPIRED') AS BIGINT) AS expired,
       CAST(count(*) FILTER (WHERE urgency = 'RED') AS BIGINT) AS red,
       CAST(count(*) FILTER (WHERE urgency = 'AMBER') AS BIGINT) AS amber,
       CAST(count(*) FILTER (WHERE urgency = 'GREEN') AS BIGINT) AS green,
       coalesce(round(sum(stock_kg), 0), 0.0) AS total_kg
FROM f
""".replace("{fefo}", FEFO_DESPATCH_SQL)
