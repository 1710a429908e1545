"""Temperature monitoring: per-location reports, limits, excursions, scores.

Readings may arrive twice as identical rows (rows equal in id are copies).
Each operator removes copies as late as it can, after its own filters and
projection, with ``distinct()``: a hash aggregate on the projected columns
that also drops copies inside each task before the shuffle. The limits table is joined without a hint: Spark broadcasts
it when its measured size is under the broadcast threshold and falls back to a
shuffled join when a site grows beyond it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldline.functions.numbers import count_if, nan_to_null, pct
from coldline.functions.times import in_lookback

READING_COLUMNS = ["id", "location", "temperature", "recorded_at", "recorded_by",
                   "is_excursion", "received_at"]

# Limits used for a location that has no row in the thresholds table.
UNCONFIGURED_MIN, UNCONFIGURED_MAX = -999.0, 999.0


def clean_readings(logs: DataFrame) -> DataFrame:
    """Readings with NaN temperature turned into NULL (copies still present)."""
    return logs.withColumn("temperature", nan_to_null(F.col("temperature")))


def unique_readings(logs: DataFrame) -> DataFrame:
    """Each reading id once, NaN temperature as NULL (copies are identical rows)."""
    return clean_readings(logs).distinct()


def limits(thresholds: DataFrame) -> DataFrame:
    return thresholds.select("location", "min_t", "max_t")


def out_of_limits(t: Column, lo: Column, hi: Column) -> Column:
    """Non-null temperature below the minimum or above the maximum."""
    return t.isNotNull() & ((t < lo) | (t > hi))


def severity(t: Column, lo: Column, hi: Column) -> Column:
    """CRITICAL when the distance from mid-range exceeds the range width."""
    return F.when(F.abs(t - (lo + hi) / 2.0) > (hi - lo), "CRITICAL").otherwise("WARNING")


def temperature_report(logs: DataFrame) -> DataFrame:
    """Per location: readings, excursions and rate, mean/min/max temperature."""
    rows = unique_readings(logs.select("id", "location", "temperature", "is_excursion"))
    return (rows.groupBy("location")
            .agg(F.count(F.lit(1)).alias("total_readings"),
                 count_if(F.col("is_excursion")).alias("excursion_count"),
                 F.round(F.avg("temperature"), 2).alias("avg_temp_c"),
                 F.round(F.min("temperature"), 2).alias("min_temp_c"),
                 F.round(F.max("temperature"), 2).alias("max_temp_c"))
            .withColumn("excursion_rate_pct",
                        pct(F.col("excursion_count"), F.col("total_readings"), 2)))


_UNIQUE_READINGS_SQL = """
u AS (SELECT DISTINCT ON (id) id, location,
             CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
             recorded_at, recorded_by, is_excursion, received_at
      FROM temperature_logs)"""

TEMPERATURE_REPORT_SQL = f"""
WITH {_UNIQUE_READINGS_SQL}
SELECT location, count(*) AS total_readings,
       CAST(count(*) FILTER (WHERE is_excursion) AS BIGINT) AS excursion_count,
       round(avg(temperature), 2) AS avg_temp_c, round(min(temperature), 2) AS min_temp_c,
       round(max(temperature), 2) AS max_temp_c,
       round(count(*) FILTER (WHERE is_excursion) * 100.0 / count(*), 2) AS excursion_rate_pct
FROM u GROUP BY location
"""


def latest_readings(logs: DataFrame) -> DataFrame:
    """Readings at each location's latest time (all of them on a tie).

    Every task keeps only the readings at its own latest time of a location, so few
    rows are shuffled.
    """
    newest_first = Window.partitionBy("location").orderBy(F.col("recorded_at").desc())
    return (clean_readings(logs.select("location", "id", "temperature", "recorded_at", "recorded_by"))
            .where(F.col("location").isNotNull() & F.col("recorded_at").isNotNull())
            .withColumn("_place", F.rank().over(newest_first)).where(F.col("_place") == 1)
            .drop("_place").distinct())


LATEST_READINGS_SQL = f"""
WITH {_UNIQUE_READINGS_SQL}
SELECT location, id, temperature, recorded_at, recorded_by FROM u
WHERE (location, recorded_at) IN (SELECT (location, max(recorded_at)) FROM u GROUP BY location)
"""


def limit_problems(logs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Locations whose limits cannot be relied on, with what is wrong and how many readings it concerns.

    Readings of a location without limits are judged by none of the excursion reports; one
    with several rows of limits is judged by each of them.
    """
    seen = (logs.select("id", "location").distinct().groupBy("location").agg(F.count(F.lit(1)).alias("readings")))
    unusable = F.coalesce(F.col("min_t") <= F.col("max_t"), F.lit(False)) == F.lit(False)
    given = (thresholds.groupBy("location").agg(F.count(F.lit(1)).alias("rows"), F.bool_or(unusable).alias("unusable"))
             .withColumnRenamed("location", "_at"))
    problem = (F.when(F.col("rows").isNull(), "no limits").when(F.col("rows") > 1, "several limits")
               .when(F.col("unusable"), "unusable limits").when(F.col("readings").isNull(), "no readings"))
    return (seen.join(given, F.col("location").eqNullSafe(F.col("_at")), "full")
            .select(F.coalesce("location", "_at").alias("location"), problem.alias("problem"),
                    F.coalesce("readings", F.lit(0)).alias("readings"))
            .where(F.col("problem").isNotNull()))


LIMIT_PROBLEMS_SQL = """
WITH s AS (SELECT location, count(DISTINCT id) AS readings FROM temperature_logs GROUP BY location),
g AS (SELECT location, count(*) AS n, bool_or(NOT coalesce(min_t <= max_t, false)) AS unusable
      FROM thresholds GROUP BY location),
p AS (SELECT coalesce(s.location, g.location) AS location,
             CASE WHEN n IS NULL THEN 'no limits' WHEN n > 1 THEN 'several limits' WHEN unusable THEN 'unusable limits'
                  WHEN readings IS NULL THEN 'no readings' END AS problem, coalesce(readings, 0) AS readings
      FROM s FULL JOIN g ON s.location IS NOT DISTINCT FROM g.location)
SELECT * FROM p WHERE problem IS NOT NULL
"""


def reading_status(logs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """OK or ALERT for each location's latest reading against its limits."""
    lo = F.coalesce(F.col("min_t"), F.lit(UNCONFIGURED_MIN))
    hi = F.coalesce(F.col("max_t"), F.lit(UNCONFIGURED_MAX))
    t = F.col("temperature")
    return (latest_readings(logs).join(limits(thresholds), "location", "left")
            .select("location", "id", "temperature", "recorded_at",
                    lo.alias("min_t"), hi.alias("max_t"),
                    F.when(t.isNotNull() & (t >= lo) & (t <= hi), "OK").otherwise("ALERT")
                    .alias("status")))


def excursions_by_threshold(logs: DataFrame, thresholds: DataFrame, as_of: datetime | str,
                            days: int = 7) -> DataFrame:
    """Readings outside their configured limits in the last ``days`` days."""
    t, lo, hi = F.col("temperature"), F.col("min_t"), F.col("max_t")
    return (clean_readings(logs.select("id", "location", "temperature", "recorded_at",
                                       "recorded_by"))
            .where(in_lookback(F.col("recorded_at"), as_of, days, "midnight"))
            .join(limits(thresholds), "location")
            .where(out_of_limits(t, lo, hi))
            .distinct()
            .select("id", "location", "temperature", "recorded_at", "recorded_by",
                    lo.alias("threshold_min"), hi.alias("threshold_max"),
                    severity(t, lo, hi).alias("severity")))


def excursions_flagged(logs: DataFrame, as_of: datetime | str, days: int = 7, edge: str = "instant") -> DataFrame:
    """Readings the logger flagged as excursions within the last ``days`` days.

    ``edge`` says where the first of these days begins, see :func:`in_lookback`.
    """
    return (clean_readings(logs.select("id", "location", "temperature", "recorded_at",
                                       "recorded_by", "is_excursion"))
            .where(F.col("is_excursion")
                   & in_lookback(F.col("recorded_at"), as_of, days, edge))
            .distinct()
            .select("id", "location", "temperature", "recorded_at", "recorded_by"))


def temperature_listing(logs: DataFrame, location: str | None = None,
                        excursions_only: bool = False, n: int = 500) -> DataFrame:
    """Newest readings (optionally one location, only excursions), numbered.

    Copies share (recorded_at, id), so the n newest distinct readings are the
    rows of dense rank <= n. Spark evaluates that filter per task before the
    single-partition exchange (a partial group limit), so only each task's
    newest n keys travel; the few surviving copies are then removed.
    """
    from coldline.operators.production import top_n
    if not 1 <= n <= 5000:
        raise ValueError("n must be between 1 and 5000")
    rows = clean_readings(logs.select("id", "location", "temperature", "recorded_at",
                                      "is_excursion"))
    if location is not None:
        rows = rows.where(F.col("location") == F.lit(location))
    if excursions_only:
        rows = rows.where(F.col("is_excursion"))
    order = [F.col("recorded_at").desc(), F.col("id").desc()]
    newest = (rows.withColumn("_r", F.dense_rank().over(Window.orderBy(*order)))
              .where(F.col("_r") <= n).drop("_r").distinct())
    return top_n(newest, order, n).select(F.col("rank").cast("int"), "id", "location",
                                          "temperature", "recorded_at", "is_excursion")


def temperature_trend(logs: DataFrame, location: str, as_of: datetime | str,
                      days: int = 7) -> DataFrame:
    """All readings of one location over the last ``days`` days."""
    return unique_readings(
        logs.select("id", "location", "recorded_at", "temperature")
        .where((F.col("location") == F.lit(location))
               & in_lookback(F.col("recorded_at"), as_of, days, "midnight"))
    ).select("id", "recorded_at", "temperature")


def temperature_compliance(logs: DataFrame, thresholds: DataFrame, as_of: datetime | str,
                           days: int = 30) -> DataFrame:
    """Percent of readings within limits over ``days`` days, configured locations only."""
    t, lo, hi = F.col("temperature"), F.col("min_t"), F.col("max_t")
    rows = (clean_readings(logs.select("id", "location", "temperature", "recorded_at"))
            .where(in_lookback(F.col("recorded_at"), as_of, days, "midnight"))
            .join(limits(thresholds), "location")
            .distinct())
    return (rows.agg(F.count(F.lit(1)).alias("total"),
                     count_if(t.isNotNull() & (t >= lo) & (t <= hi)).alias("in_spec"))
            .withColumn("score", pct(F.col("in_spec"), F.col("total"), 1)))


def temperature_score(logs: DataFrame, as_of: datetime | str, days: int = 30) -> DataFrame:
    """Dashboard score from the stored excursion flag: share of readings not flagged."""
    rows = (logs.select("id", "recorded_at", "is_excursion")
            .where(in_lookback(F.col("recorded_at"), as_of, days, "midnight"))
            .distinct())
    return (rows.agg(F.count(F.lit(1)).alias("total"),
                     count_if(~F.col("is_excursion")).alias("ok"))
            .withColumn("score", pct(F.col("ok"), F.col("total"), 1)))


# Reference SQL (templates rendered with coldline.functions.sqltext.render_sql).

READING_STATUS_SQL = f"""
WITH {_UNIQUE_READINGS_SQL},
l AS (SELECT location, id, temperature, recorded_at FROM u
      WHERE (location, recorded_at) IN (SELECT (location, max(recorded_at)) FROM u GROUP BY location))
SELECT l.location, id, temperature, recorded_at, coalesce(min_t, -999.0) AS min_t,
       coalesce(max_t, 999.0) AS max_t,
       CASE WHEN temperature >= coalesce(min_t, -999.0) AND temperature <= coalesce(max_t, 999.0)
            THEN 'OK' ELSE 'ALERT' END AS status
FROM l LEFT JOIN thresholds t ON l.location = t.location
"""

EXCURSIONS_BY_THRESHOLD_SQL = """
WITH {{u}}
SELECT id, u.location, temperature, recorded_at, recorded_by, min_t AS threshold_min,
       max_t AS threshold_max,
       CASE WHEN abs(temperature - (min_t + max_t) / 2) > max_t - min_t THEN 'CRITICAL'
            ELSE 'WARNING' END AS severity
FROM u JOIN thresholds t ON u.location = t.location
WHERE recorded_at >= {start} AND recorded_at <= {as_of}
  AND temperature IS NOT NULL AND (temperature < min_t OR temperature > max_t)
""".replace("{{u}}", _UNIQUE_READINGS_SQL)

EXCURSIONS_FLAGGED_SQL = """
WITH {{u}}
SELECT id, location, temperature, recorded_at, recorded_by FROM u
WHERE is_excursion AND recorded_at >= {start_instant} AND recorded_at <= {as_of}
""".replace("{{u}}", _UNIQUE_READINGS_SQL)

TEMPERATURE_LISTING_SQL = """
WITH {{u}}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY recorded_at DESC, id DESC) AS INTEGER) AS rank,
         id, location, temperature, recorded_at, is_excursion
  FROM u WHERE ({location} IS NULL OR location = {location}) AND (NOT {excursions_only} OR is_excursion)) t
WHERE rank <= {n}
""".replace("{{u}}", _UNIQUE_READINGS_SQL)

TEMPERATURE_TREND_SQL = """
WITH {{u}}
SELECT id, recorded_at, temperature FROM u
WHERE location = {location} AND recorded_at >= {start} AND recorded_at <= {as_of}
""".replace("{{u}}", _UNIQUE_READINGS_SQL)

TEMPERATURE_COMPLIANCE_SQL = """
WITH {{u}},
r AS (SELECT u.*, min_t, max_t FROM u JOIN thresholds t ON u.location = t.location
      WHERE recorded_at >= {start} AND recorded_at <= {as_of})
SELECT count(*) AS total,
       CAST(count(*) FILTER (WHERE temperature >= min_t AND temperature <= max_t) AS BIGINT) AS in_spec,
       coalesce(round(count(*) FILTER (WHERE temperature >= min_t AND temperature <= max_t) * 100.0
                      / nullif(count(*), 0), 1), 0.0) AS score
FROM r
""".replace("{{u}}", _UNIQUE_READINGS_SQL)

TEMPERATURE_SCORE_SQL = """
WITH {{u}},
r AS (SELECT * FROM u WHERE recorded_at >= {start} AND recorded_at <= {as_of})
SELECT count(*) AS total, CAST(count(*) FILTER (WHERE NOT is_excursion) AS BIGINT) AS ok,
       coalesce(round(count(*) FILTER (WHERE NOT is_excursion) * 100.0 / nullif(count(*), 0), 1), 0.0)
           AS score
FROM r
""".replace("{{u}}", _UNIQUE_READINGS_SQL)
