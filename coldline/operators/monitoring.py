"""Checks on the temperature monitoring itself, and on what an excursion touched.

Silent probes, drifting probes, the service level through time, and the batches that lay in
a zone while it was out of limits. Readings are first reduced to a small table per location
and short period, so a busy location costs no more later on than a quiet one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldline.functions.numbers import count_if, pct
from coldline.functions.times import floor_div, ts_lit, utc_date
from coldline.operators.temperature import clean_readings

MICROS_PER_MINUTE = 60_000_000
TEMPERATURE_TARGET = 95.0
#: Factor of the two-sample Kolmogorov-Smirnov test at a significance of 5 percent.
KS_FACTOR = 1.36


def monitoring_gaps(logs: DataFrame, thresholds: DataFrame, as_of: datetime | str,
                    max_minutes: int = 15) -> DataFrame:
    """Times when a location with limits had no reading for more than ``max_minutes``.

    Two readings within one period of that length are never too far apart, so only the first
    and last reading of each period matter. ``ongoing`` marks silence up to ``as_of``; a
    location that never had a reading is silent since an unknown time.
    """
    longest = max_minutes * MICROS_PER_MINUTE
    at = F.unix_micros("recorded_at")
    periods = (clean_readings(logs.select("location", "temperature", "recorded_at"))
               .where(F.col("temperature").isNotNull() & (F.col("recorded_at") <= ts_lit(as_of)))
               .groupBy("location", floor_div(at, longest).alias("period"))
               .agg(F.min("recorded_at").alias("first"), F.max("recorded_at").alias("gap_start")))
    following = F.lead("first").over(Window.partitionBy("location").orderBy("period"))
    silent = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (thresholds.select("location").distinct().join(periods, "location", "left")
            .withColumn("next", following)
            .select("location", "gap_start", F.coalesce("next", ts_lit(as_of)).alias("gap_end"),
                    F.col("next").isNull().alias("ongoing"))
            .where(F.col("gap_start").isNull() | (silent > longest))
            .select("location", "gap_start", "gap_end", F.round(silent / MICROS_PER_MINUTE, 1).alias("minutes"),
                    "ongoing"))


MONITORING_GAPS_SQL = """
WITH r AS (SELECT DISTINCT location, recorded_at FROM temperature_logs
           WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND recorded_at <= {as_of}),
n AS (SELECT t.location, recorded_at AS gap_start,
             lead(recorded_at) OVER (PARTITION BY t.location ORDER BY recorded_at) AS following
      FROM (SELECT DISTINCT location FROM thresholds) t LEFT JOIN r ON r.location = t.location),
g AS (SELECT location, gap_start, coalesce(following, {as_of}) AS gap_end, following IS NULL AS ongoing FROM n)
SELECT location, gap_start, gap_end,
       round((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0, 1) AS minutes, ongoing
FROM g WHERE gap_start IS NULL OR gap_end - gap_start > INTERVAL 15 MINUTE
"""


def rolling_service_level(logs: DataFrame, days: int = 30, target: float = TEMPERATURE_TARGET) -> DataFrame:
    """Share of readings in spec over the ``days`` up to each day, from the first day to the last.

    Only daily sums are rolled up, one row per day of the calendar.
    """
    daily = (logs.select("id", "recorded_at", "is_excursion").distinct()
             .groupBy(utc_date(F.col("recorded_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), count_if(~F.col("is_excursion")).alias("good"))
             .where(F.col("day").isNotNull()))
    calendar = daily.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    window = Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, Window.currentRow)
    return (calendar.join(daily, "day", "left")
            .select("day", F.coalesce(F.sum("n").over(window), F.lit(0)).alias("readings"),
                    F.coalesce(F.sum("good").over(window), F.lit(0)).alias("in_spec"))
            .withColumn("actual", pct(F.col("in_spec"), F.col("readings"), 2))
            .withColumn("met", F.col("actual") >= F.lit(target)))


ROLLING_SERVICE_LEVEL_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, is_excursion
           FROM temperature_logs),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM u),
w AS (SELECT c.day, count(id) AS readings, count(id) FILTER (WHERE NOT is_excursion) AS in_spec
      FROM c LEFT JOIN u ON u.day BETWEEN c.day - 29 AND c.day GROUP BY c.day)
SELECT day, readings, in_spec, coalesce(round(in_spec * 100.0 / nullif(readings, 0), 2), 0.0) AS actual,
       coalesce(round(in_spec * 100.0 / nullif(readings, 0), 2), 0.0) >= 95.0 AS met
FROM w
"""


def reading_drift(logs: DataFrame, min_distance: float = 0.1) -> DataFrame:
    """How far each location's temperatures of a month lie from those of its previous month.

    ``distance`` is the largest difference between the two cumulative distributions (the
    Kolmogorov-Smirnov statistic). Readings are counted by value first; probes have a limited
    resolution, so few values per month remain to be put in order.
    """
    counts = (clean_readings(logs.select("id", "location", "temperature", "recorded_at"))
              .where(F.col("temperature").isNotNull()).distinct()
              .groupBy("location", F.trunc(utc_date(F.col("recorded_at")), "month").alias("month"), "temperature")
              .agg(F.count(F.lit(1)).alias("n")))
    by_month = Window.partitionBy("location").orderBy("month")
    months = (counts.groupBy("location", "month").agg(F.sum("n").alias("readings"))
              .withColumns({"previous_month": F.lag("month").over(by_month), "next_month": F.lead("month").over(by_month),
                            "previous_readings": F.lag("readings").over(by_month)}))
    # Each month is compared with the one before it, and the next one with it.
    roles = F.inline(F.array(F.struct(F.col("month"), F.col("n").alias("now"), F.lit(0).alias("earlier")),
                             F.struct(F.col("next_month").alias("month"), F.lit(0).alias("now"),
                                      F.col("n").alias("earlier"))))
    compared = (counts.join(months.select("location", "month", "next_month"),
                            ["location", "month"]).select("location", "temperature", roles)
                .where(F.col("month").isNotNull())
                .groupBy("location", "month", "temperature").agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier")))
    up_to = (Window.partitionBy("location", "month").orderBy("temperature")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = (compared.select("location", "month", F.sum("now").over(up_to).alias("now"),
                             F.sum("earlier").over(up_to).alias("earlier"))
             .join(months.where(F.col("previous_month").isNotNull()), ["location", "month"]))
    n, m = F.col("readings"), F.col("previous_readings")
    return (steps.groupBy("location", "month", "previous_month", "readings", "previous_readings")
            .agg(F.max(F.abs(F.col("now") / n - F.col("earlier") / m)).alias("distance"))
            .withColumn("drifted", (F.col("distance") > min_distance)
                        & (F.col("distance") > KS_FACTOR * F.sqrt(1 / n + 1 / m))))


READING_DRIFT_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, location, temperature,
                  CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS month
           FROM temperature_logs WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
c AS (SELECT location, month, count(*) AS readings FROM u GROUP BY location, month),
m AS (SELECT *, lag(month) OVER w AS previous_month, lag(readings) OVER w AS previous_readings
      FROM c WINDOW w AS (PARTITION BY location ORDER BY month)),
v AS (SELECT m.location, m.month, u.temperature, count(*) FILTER (WHERE u.month = m.month) AS a,
             count(*) FILTER (WHERE u.month = m.previous_month) AS b
      FROM m JOIN u ON u.location = m.location AND u.month IN (m.month, m.previous_month)
      WHERE previous_month IS NOT NULL GROUP BY ALL),
s AS (SELECT location, month, sum(a) OVER w AS a, sum(b) OVER w AS b
      FROM v WINDOW w AS (PARTITION BY location, month ORDER BY temperature)),
d AS (SELECT m.location, m.month, previous_month, readings, previous_readings,
             max(abs(a / readings - b / previous_readings)) AS distance
      FROM m JOIN s ON s.location = m.location AND s.month = m.month GROUP BY ALL)
SELECT *, distance > 0.1 AND distance > 1.36 * sqrt(1 / readings + 1 / previous_readings) AS drifted FROM d
"""


def excursion_batch_review(batches: DataFrame, products: DataFrame, events: DataFrame,
                           store_days: int = 5, alert_minutes: float = 30) -> DataFrame:
    """Batches whose storage zone left its limits while they were in store, for quarantine.

    ``events`` are excursion runs per location. All batches of one zone and production day
    share the same storage time, so exposure is worked out once for each of these. Storage
    times and events meet on the first day that they have in common.
    """
    stored = (batches.where(F.col("production_date").isNotNull())
              .select("id", "batch_code", "product_id", "production_date", "status", "stock_kg")
              .join(products.select(F.col("id").alias("product_id"), F.col("storage_zone").alias("zone")), "product_id"))
    begin = F.col("production_date")
    stays = (stored.select("zone", "production_date").distinct()
             .withColumn("day", F.explode(F.sequence(begin, F.date_add(begin, store_days)))))
    start, end = utc_date(F.col("start_time")), utc_date(F.col("end_time"))
    days_out = (events.select(F.col("location").alias("zone"), "start_time", start.alias("start_day"), "duration_minutes",
                              F.explode(F.sequence(start, end)).alias("day")))
    exposed = (stays.join(days_out, ["zone", "day"])
               .where(F.col("day") == F.greatest("production_date", "start_day"))
               .groupBy("zone", "production_date")
               .agg(F.count(F.lit(1)).alias("excursions"), F.min("start_time").alias("first_start"),
                    F.max("duration_minutes").alias("longest_minutes")))
    return (stored.join(exposed, ["zone", "production_date"])
            .select("id", "batch_code", "zone", "status", "stock_kg", "excursions", "first_start", "longest_minutes",
                    (F.col("longest_minutes") > alert_minutes).alias("review")))


EXCURSION_BATCH_REVIEW_SQL = """
SELECT b.id, b.batch_code, p.storage_zone AS zone, b.status, b.stock_kg, count(*) AS excursions,
       min(e.start_time) AS first_start, max(e.duration_minutes) AS longest_minutes,
       max(e.duration_minutes) > 30 AS review
FROM batches b JOIN products p ON p.id = b.product_id
JOIN ({events}) e ON e.location = p.storage_zone
  AND e.start_time < CAST(b.production_date + 6 AS TIMESTAMP) AT TIME ZONE 'UTC'
  AND e.end_time >= CAST(b.production_date AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY b.id, b.batch_code, p.storage_zone, b.status, b.stock_kg
"""
