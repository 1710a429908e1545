"""Batch and raw-material code expressions.

Short trace codes have the form ``[D|F]YDDD[sub]``: D defrost / F fresh, Y the
last digit of the year (2020s), DDD the day of the year, then a sub-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code patterns recognised by format detection, in order of precedence.
ERP_FACTORY_PATTERN = r"^[DF][0-9]{4}[A-Z]$"
STANDARD_PATTERN = r"^(RM|PR)-[0-9]{6}-[0-9]{4}$"
JULIAN_PATTERN = r"^[0-9]{4,5}[A-Z]?$"

# Shelf life in days and storage zone implied by the code's type letter.
FRESH_LIFE_DAYS, DEFROST_LIFE_DAYS = 19, 11
FRESH_ZONE, DEFROST_ZONE = "Zone A", "Zone B"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalise_code(c: Column) -> Column:
    """Codes compare after trimming white space and upper-casing."""
    return F.upper(strip_ws(c))


def link_key(c: Column) -> Column:
    """A code as links compare it; blank codes are NULL and never link."""
    return F.nullif(normalise_code(c), F.lit(""))


def link_key_sql(column: str) -> str:
    """The same for reference SQL."""
    return f"nullif(upper(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')), '')"


def decode_batch_code(code: Column) -> Column:
    """Struct of the fields encoded in a short trace code; NULL fields when invalid."""
    c = normalise_code(code)
    valid = (F.length(c) >= 5) & F.substring(c, 1, 1).isin("D", "F") \
        & F.substring(c, 2, 4).rlike("^[0-9]{4}$")
    is_d = F.substring(c, 1, 1) == "D"
    year = (F.lit(2020) + F.substring(c, 2, 1).cast("int"))
    julian = F.substring(c, 3, 3).cast("int")
    pack = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), julian - 1)
    life = F.when(is_d, DEFROST_LIFE_DAYS).otherwise(FRESH_LIFE_DAYS)

    def ok(v: Column) -> Column:
        return F.when(valid, v)

    return F.struct(
        c.alias("code"),
        ok(F.when(is_d, "Defrost").otherwise("Fresh")).alias("product_type"),
        ok(year).cast("int").alias("year"),
        ok(julian).cast("int").alias("julian_day"),
        ok(F.substring(c, 6, 1 << 30)).alias("sub_batch"),
        ok(pack).alias("pack_date"),
        ok(life).cast("int").alias("shelf_life_days"),
        ok(F.date_add(pack, life)).alias("use_by_date"),
        ok(F.when(is_d, DEFROST_ZONE).otherwise(FRESH_ZONE)).alias("storage"),
    )


def code_format(code: Column) -> Column:
    """'erp_factory', 'standard', 'julian' or 'unknown' for a code."""
    c = normalise_code(code)
    return (F.when(code.isNull(), "unknown")
            .when(c.rlike(ERP_FACTORY_PATTERN), "erp_factory")
            .when(c.rlike(STANDARD_PATTERN), "standard")
            .when(c.rlike(JULIAN_PATTERN), "julian")
            .otherwise("unknown"))


def julian_part(d: Column) -> Column:
    """Last digit of the year followed by the day of year on three digits."""
    return F.concat((F.year(d) % 10).cast("string"), F.lpad(F.dayofyear(d).cast("string"), 3, "0"))


def decode_batch_codes(batches: DataFrame) -> DataFrame:
    """One decoded row per batch id."""
    return (batches.select("id", decode_batch_code(F.col("batch_code")).alias("d"))
            .select("id", "d.*"))


DECODE_BATCH_CODE_SQL = """
WITH c AS (SELECT id, upper(regexp_replace(batch_code, '^\\s+|\\s+$', '', 'g')) AS code
           FROM batches),
v AS (SELECT id, code,
             length(code) >= 5 AND substr(code, 1, 1) IN ('D', 'F')
               AND regexp_matches(substr(code, 2, 4), '^[0-9]{4}$') AS ok
      FROM c)
SELECT id, code,
       CASE WHEN ok THEN CASE WHEN substr(code, 1, 1) = 'D' THEN 'Defrost' ELSE 'Fresh' END END
           AS product_type,
       CASE WHEN ok THEN 2020 + CAST(substr(code, 2, 1) AS INTEGER) END AS year,
       CASE WHEN ok THEN CAST(substr(code, 3, 3) AS INTEGER) END AS julian_day,
       CASE WHEN ok THEN substr(code, 6) END AS sub_batch,
       CASE WHEN ok THEN CAST(make_date(2020 + CAST(substr(code, 2, 1) AS INTEGER), 1, 1)
            + (CAST(substr(code, 3, 3) AS INTEGER) - 1) AS DATE) END AS pack_date,
       CASE WHEN ok THEN CASE WHEN substr(code, 1, 1) = 'D' THEN 11 ELSE 19 END END
           AS shelf_life_days,
       CASE WHEN ok THEN CAST(make_date(2020 + CAST(substr(code, 2, 1) AS INTEGER), 1, 1)
            + (CAST(substr(code, 3, 3) AS INTEGER) - 1)
            + CASE WHEN substr(code, 1, 1) = 'D' THEN 11 ELSE 19 END AS DATE) END AS use_by_date,
       CASE WHEN ok THEN CASE WHEN substr(code, 1, 1) = 'D' THEN 'Zone B' ELSE 'Zone A' END END
           AS storage
FROM v
"""


def detect_code_formats(batches: DataFrame, raw_materials: DataFrame,
                        orders: DataFrame) -> DataFrame:
    """Count codes per (source, format) over the three code-carrying tables."""
    codes = (batches.select(F.lit("batches").alias("source"), F.col("batch_code").alias("code"))
             .unionByName(raw_materials.select(F.lit("raw_materials").alias("source"),
                                               F.col("batch_code").alias("code")))
             .unionByName(orders.select(F.lit("customer_orders").alias("source"),
                                        F.col("production_batch").alias("code"))))
    return (codes.groupBy("source", code_format(F.col("code")).alias("format"))
            .agg(F.count(F.lit(1)).alias("codes")))


DETECT_CODE_FORMAT_SQL = """
WITH c AS (
  SELECT 'batches' AS source, batch_code AS code FROM batches
  UNION ALL SELECT 'raw_materials', batch_code FROM raw_materials
  UNION ALL SELECT 'customer_orders', production_batch FROM customer_orders),
n AS (SELECT source, code, upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g')) AS c FROM c)
SELECT source,
       CASE WHEN code IS NULL THEN 'unknown'
            WHEN regexp_matches(c, '^[DF][0-9]{4}[A-Z]$') THEN 'erp_factory'
            WHEN regexp_matches(c, '^(RM|PR)-[0-9]{6}-[0-9]{4}$') THEN 'standard'
            WHEN regexp_matches(c, '^[0-9]{4,5}[A-Z]?$') THEN 'julian'
            ELSE 'unknown' END AS format,
       count(*) AS codes
FROM n GROUP BY 1, 2
"""


def encode_julian(batches: DataFrame) -> DataFrame:
    """Julian part built from the production date, checked against the stored code."""
    j = julian_part(F.col("production_date"))
    return (batches.where(F.col("production_date").isNotNull())
            .select("id", "production_date", j.alias("julian"),
                    (F.substring(normalise_code(F.col("batch_code")), 2, 4) == j).alias("matches")))


ENCODE_JULIAN_SQL = """
SELECT id, production_date,
       CAST(year(production_date) % 10 AS VARCHAR) || lpad(CAST(dayofyear(production_date) AS VARCHAR), 3, '0')
           AS julian,
       substr(upper(regexp_replace(batch_code, '^\\s+|\\s+$', '', 'g')), 2, 4)
         = CAST(year(production_date) % 10 AS VARCHAR) || lpad(CAST(dayofyear(production_date) AS VARCHAR), 3, '0')
           AS matches
FROM batches WHERE production_date IS NOT NULL
"""
