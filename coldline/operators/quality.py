"""Declarative data validation.

A rule is data: the field, the name of its check and the check's limits. Each row
gets one array of all its failures in a single pass; rows with an empty array pass,
and exploding the array lists the failing cells. Nothing is shuffled for it.
"""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldline.functions.codes import strip_ws
from coldline.functions.times import ts_lit

Rule = dict[str, Any]

FAILURES = "array<struct<field:string,rule:string,value:string,message:string>>"


def acceptable(rule: Rule, cell: Column, as_of: datetime | str | None) -> Column | None:
    """When a cell satisfies a rule, as a condition that may be NULL; None for unknown checks.

    Both number checks are intervals, and a cell that is no number lies in none.
    """
    text = cell.cast("string")
    number = F.nullif(cell.try_cast("double"), F.lit(float("nan")))
    match rule["check"]:
        case "numeric_range":
            return number.between(float(rule["min_val"]), float(rule["max_val"]))
        case "positive":
            return number > 0
        case "not_null":
            return F.length(strip_ws(text)) > 0
        case "regex":
            return text.rlike(f"\\A(?:{rule['pattern']})")
        case "in_set":
            return F.array_contains(F.array(*[F.lit(x.lower()) for x in rule["allowed"]]), F.lower(text))
        case "not_future":
            limit = rule.get("as_of", as_of)
            if limit is None:
                raise ValueError("not_future needs as_of")
            return ~F.coalesce(cell.try_cast("timestamp") > ts_lit(limit), F.lit(False))
    return None


# Rule sets of the compliance tables.
BATCH_RULES: list[Rule] = [
    {"field": "batch_code", "check": "regex", "pattern": r"[DF][0-9]{4}[A-Z]\z"},
    {"field": "raw_input_kg", "check": "positive"},
    {"field": "finished_output_kg", "check": "positive"},
    {"field": "yield_pct", "check": "numeric_range", "min_val": 0, "max_val": 100},
]

TEMPERATURE_RULES: list[Rule] = [
    {"field": "temperature", "check": "numeric_range", "min_val": -30, "max_val": 30},
    {"field": "location", "check": "not_null"},
    {"field": "recorded_at", "check": "not_future"},
]

# The fourteen allergens declared under EU food-information rules.
EU_14_ALLERGENS = ["fish", "crustaceans", "molluscs", "milk", "eggs", "gluten", "soya",
                   "sulphites", "mustard", "celery", "sesame", "lupin", "nuts", "peanuts"]

ALLERGEN_RULES: list[Rule] = [
    {"field": "allergen", "check": "in_set", "allowed": EU_14_ALLERGENS},
]


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A stored value as text; NULL stays NULL.

    Numbers use Spark's shortest round-trip form; instants are ISO 8601 with
    their offset, so the text names one instant whatever the session zone.
    """
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return c.cast("string")


def with_failures(df: DataFrame, rules: list[Rule], as_of: datetime | str | None = None) -> DataFrame:
    """Add ``failures``: what every row fails, as (field, rule, value, message).

    Rules naming a missing column or an unknown check are skipped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    found = []
    for rule in rules:
        name = rule.get("field")
        passes = acceptable(rule, F.col(name), as_of) if name in types else None
        if passes is not None:
            found.append(F.when(~F.coalesce(passes, F.lit(False)), F.struct(
                F.lit(name).alias("field"), F.lit(rule["check"]).alias("rule"),
                value_text(F.col(name), types[name]).alias("value"),
                F.lit(f"{name} failed {rule['check']} check").alias("message"))))
    return df.withColumn("failures", F.array_compact(F.array(*found)).cast(FAILURES))


def violations(df: DataFrame, rules: list[Rule], id_col: str = "id",
               as_of: datetime | str | None = None) -> DataFrame:
    """One row per failing (row id, field, rule)."""
    return with_failures(df, rules, as_of).select(F.col(id_col).alias("id"), F.inline("failures"))


def validate_batches(batches: DataFrame) -> DataFrame:
    """Every failing cell of the batch rule set."""
    return violations(batches, BATCH_RULES)


def validate_readings(logs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Every failing cell of the temperature rule set, each reading id once.

    Copies of a reading are identical, so their violations are identical too;
    de-duplicating the (few) violation rows replaces a shuffle of all readings.
    """
    return (violations(logs, TEMPERATURE_RULES, as_of=as_of)
            .distinct())


def validation_summary(tables: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per table: ids checked, passed, failed, violations and verdict.

    ``tables`` holds ``(name, rows, violations)``; rows may repeat an id.
    """
    out = None
    for name, rows, found in tables:
        checked = rows.agg(F.countDistinct("id").alias("n")).select(
            F.lit(name).alias("table"), F.lit("total_rows").alias("k"), "n")
        failed = found.agg(F.countDistinct("id").alias("n")).select(
            F.lit(name).alias("table"), F.lit("failed_rows").alias("k"), "n")
        count = found.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table"), F.lit("violations").alias("k"), "n")
        part = checked.unionByName(failed).unionByName(count)
        out = part if out is None else out.unionByName(part)
    wide = out.groupBy("table").agg(
        *[F.max(F.when(F.col("k") == k, F.col("n"))).alias(k)
          for k in ("total_rows", "failed_rows", "violations")])
    return wide.select(
        "table", "total_rows", (F.col("total_rows") - F.col("failed_rows")).alias("passed_rows"),
        "failed_rows", "violations",
        F.when(F.col("failed_rows") == 0, "PASS").otherwise("FAIL").alias("status"))


VALIDATE_BATCHES_SQL = """
WITH v AS (
  SELECT id, 'batch_code' AS field, 'regex' AS rule, batch_code AS value FROM batches
  WHERE batch_code IS NULL OR NOT regexp_matches(batch_code, '^[DF][0-9]{4}[A-Z]$')
  UNION ALL
  SELECT id, 'raw_input_kg', 'positive', CAST(raw_input_kg AS VARCHAR) FROM batches
  WHERE raw_input_kg IS NULL OR isnan(raw_input_kg) OR raw_input_kg <= 0
  UNION ALL
  SELECT id, 'finished_output_kg', 'positive', CAST(finished_output_kg AS VARCHAR) FROM batches
  WHERE finished_output_kg IS NULL OR isnan(finished_output_kg) OR finished_output_kg <= 0
  UNION ALL
  SELECT id, 'yield_pct', 'numeric_range', CAST(yield_pct AS VARCHAR) FROM batches
  WHERE yield_pct IS NULL OR isnan(yield_pct) OR yield_pct < 0 OR yield_pct > 100)
SELECT id, field, rule, value, field || ' failed ' || rule || ' check' AS message FROM v
"""

VALIDATE_READINGS_SQL = """
WITH u AS (SELECT DISTINCT ON (id) * FROM temperature_logs),
v AS (
  SELECT id, 'temperature' AS field, 'numeric_range' AS rule,
         CASE WHEN isnan(temperature) THEN 'NaN' ELSE CAST(temperature AS VARCHAR) END AS value
  FROM u WHERE temperature IS NULL OR isnan(temperature) OR temperature < -30 OR temperature > 30
  UNION ALL
  SELECT id, 'location', 'not_null', location FROM u
  WHERE location IS NULL OR trim(location, ' \t\n\r') = ''
  UNION ALL
  SELECT id, 'recorded_at', 'not_future', strftime(recorded_at, '%Y-%m-%dT%H:%M:%S.%fZ') FROM u
  WHERE recorded_at > {as_of})
SELECT id, field, rule, value, field || ' failed ' || rule || ' check' AS message FROM v
"""

VALIDATION_SUMMARY_SQL = """
WITH vb AS ({batches}),
vr AS ({readings}),
s AS (
  SELECT 'batches' AS "table", (SELECT count(DISTINCT id) FROM batches) AS total_rows,
         (SELECT count(DISTINCT id) FROM vb) AS failed_rows, (SELECT count(*) FROM vb) AS violations
  UNION ALL
  SELECT 'temperature_logs', (SELECT count(DISTINCT id) FROM temperature_logs),
         (SELECT count(DISTINCT id) FROM vr), (SELECT count(*) FROM vr))
SELECT "table", total_rows, total_rows - failed_rows AS passed_rows, failed_rows, violations,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM s
"""


def validate_allergens(products: DataFrame) -> DataFrame:
    """Declared allergens outside the EU-14 list, one violation per product and allergen."""
    from coldline.operators.allergens import allergen_set
    rows = products.select("id", F.explode(allergen_set(F.col("allergens"))).alias("allergen"))
    return violations(rows, ALLERGEN_RULES).distinct()


VALIDATE_ALLERGENS_SQL = r"""
WITH s AS (
  SELECT DISTINCT id, lower(regexp_replace(a, '^\s+|\s+$', '', 'g')) AS allergen
  FROM (SELECT id, unnest(string_split_regex(coalesce(allergens, ''), '[,;]')) AS a FROM products) t)
SELECT id, 'allergen' AS field, 'in_set' AS rule, allergen AS value,
       'allergen failed in_set check' AS message
FROM s
WHERE allergen <> '' AND allergen NOT IN ('fish', 'crustaceans', 'molluscs', 'milk', 'eggs',
      'gluten', 'soya', 'sulphites', 'mustard', 'celery', 'sesame', 'lupin', 'nuts', 'peanuts')
"""
