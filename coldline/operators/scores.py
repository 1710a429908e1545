"""Compliance scores, service levels and the audit summary.

Each score is a one-row aggregate. They are combined by a union of named
metric rows and one more aggregate, never by joining one-row frames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldline.functions.numbers import count_if, pct, mean_of_scores
from coldline.functions.times import in_lookback
from coldline.operators.shelf_life import shelf_life_summary
from coldline.operators.temperature import temperature_compliance, temperature_score
from coldline.operators.trace import traceability_score

PASS_THRESHOLD = 85.0
TEMPERATURE_SLO_TARGET, TRACEABILITY_SLO_TARGET = 95.0, 90.0
# Weights of the weighted overall scores: temperature, traceability, shelf life.
WEIGHTED2 = (0.4, 0.4, 0.0)
WEIGHTED3 = (0.4, 0.4, 0.2)


def _metrics_row(parts: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fold one-row metrics ``(name, frame, column)`` into one row, a column per name."""
    union = None
    for name, df, column in parts:
        m = df.select(F.lit(name).alias("metric"), F.col(column).cast("double").alias("value"))
        union = m if union is None else union.unionByName(m)
    return union.agg(*[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
                       for name, _, _ in parts])


def overall_score(logs: DataFrame, thresholds: DataFrame, batches: DataFrame,
                  as_of: datetime | str) -> DataFrame:
    """Overall score and PASS/FAIL in the three weightings ('mean', 'weighted2', 'weighted3')."""
    row = _metrics_row([
        ("t1", temperature_score(logs, as_of, 30), "score"),
        ("r1", traceability_score(batches, "dashboard", as_of), "score"),
        ("t2", temperature_compliance(logs, thresholds, as_of, 30), "score"),
        ("r2", traceability_score(batches, "all_time"), "score"),
        ("s", shelf_life_summary(batches, as_of), "compliance_pct"),
    ])
    t1, r1, t2, r2, s = (F.col(c) for c in ("t1", "r1", "t2", "r2", "s"))
    modes = F.array(
        F.struct(F.lit("mean").alias("mode"), mean_of_scores(t1, r1).alias("raw")),
        F.struct(F.lit("weighted2").alias("mode"),
                 (WEIGHTED2[0] * t2 + WEIGHTED2[1] * r2).alias("raw")),
        F.struct(F.lit("weighted3").alias("mode"),
                 (WEIGHTED3[0] * t2 + WEIGHTED3[1] * r2 + WEIGHTED3[2] * s).alias("raw")))
    out = row.select(F.explode(modes).alias("m")).select(
        "m.mode", F.round("m.raw", 1).alias("score"))
    return out.withColumn("status", F.when(F.col("score") >= PASS_THRESHOLD, "PASS")
                          .otherwise("FAIL"))


def slo_status(logs: DataFrame, batches: DataFrame, as_of: datetime | str,
               days: int = 30) -> DataFrame:
    """Temperature in-spec and traceability completeness against their targets."""
    temp = (logs.select("id", "recorded_at", "is_excursion")
            .where(in_lookback(F.col("recorded_at"), as_of, days, "instant"))
            .distinct()
            .agg(pct(count_if(~F.col("is_excursion")), F.count(F.lit(1)), 2).alias("actual"))
            .select(F.lit("temperature_compliance").alias("name"),
                    F.lit(TEMPERATURE_SLO_TARGET).alias("target"), "actual"))
    link = F.col("raw_material_batch")
    trace = (batches.agg(pct(count_if(link.isNotNull() & (link != "")), F.count(F.lit(1)), 2)
                         .alias("actual"))
             .select(F.lit("traceability_completeness").alias("name"),
                     F.lit(TRACEABILITY_SLO_TARGET).alias("target"), "actual"))
    both = temp.unionByName(trace).withColumn("met", F.col("actual") >= F.col("target"))
    overall = both.agg(F.bool_and("met").alias("met")).select(
        F.lit("overall").alias("name"), F.lit(None).cast("double").alias("target"),
        F.lit(None).cast("double").alias("actual"), "met")
    return both.unionByName(overall)


SLO_STATUS_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, is_excursion FROM temperature_logs
           WHERE recorded_at >= {start_instant} AND recorded_at <= {as_of}),
t AS (SELECT 'temperature_compliance' AS name, 95.0 AS target,
             coalesce(round(count(*) FILTER (WHERE NOT is_excursion) * 100.0 / nullif(count(*), 0), 2), 0.0)
                 AS actual FROM u),
r AS (SELECT 'traceability_completeness' AS name, 90.0 AS target,
             coalesce(round(count(*) FILTER (WHERE raw_material_batch IS NOT NULL AND raw_material_batch <> '')
                            * 100.0 / nullif(count(*), 0), 2), 0.0) AS actual FROM batches),
b AS (SELECT name, CAST(target AS DOUBLE) AS target, CAST(actual AS DOUBLE) AS actual,
             actual >= target AS met FROM t UNION ALL
      SELECT name, CAST(target AS DOUBLE), CAST(actual AS DOUBLE), actual >= target FROM r)
SELECT * FROM b
UNION ALL SELECT 'overall', NULL, NULL, bool_and(met) FROM b
"""


def audit_summary(logs: DataFrame, batches: DataFrame, as_of: datetime | str) -> DataFrame:
    """One-row audit report: scores, verdict and recent excursion count."""
    excursions = (logs.select("id", "recorded_at", "is_excursion")
                  .where(F.col("is_excursion")
                         & in_lookback(F.col("recorded_at"), as_of, 30, "midnight"))
                  .distinct().agg(F.count(F.lit(1)).alias("n")))
    row = _metrics_row([
        ("temperature_score", temperature_score(logs, as_of, 30), "score"),
        ("traceability_score", traceability_score(batches, "dashboard", as_of), "score"),
        ("excursions_30d", excursions, "n"),
    ])
    overall = F.round(mean_of_scores(F.col("temperature_score"), F.col("traceability_score")), 1)
    return row.select(
        "temperature_score", "traceability_score", overall.alias("overall_score"),
        F.when(overall >= PASS_THRESHOLD, "PASS").otherwise("FAIL").alias("status"),
        F.col("excursions_30d").cast("long").alias("excursions_30d"))


AUDIT_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, recorded_at, is_excursion FROM temperature_logs
           WHERE recorded_at >= {start} AND recorded_at <= {as_of}),
t AS (SELECT coalesce(round(count(*) FILTER (WHERE NOT is_excursion) * 100.0 / nullif(count(*), 0), 1), 0.0)
                 AS temperature_score,
             count(*) FILTER (WHERE is_excursion) AS excursions_30d FROM u),
r AS (SELECT round(count(raw_material_batch) * 100.0 / greatest(count(*), 1), 1) AS traceability_score
      FROM batches WHERE production_date >= {first_day} AND production_date <= {today})
SELECT temperature_score, traceability_score,
       round((temperature_score + traceability_score) / 2, 1) AS overall_score,
       CASE WHEN round((temperature_score + traceability_score) / 2, 1) >= 85 THEN 'PASS' ELSE 'FAIL' END
           AS status,
       CAST(excursions_30d AS BIGINT) AS excursions_30d
FROM t, r
"""


OVERALL_SCORE_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, location,
                  CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
                  recorded_at, is_excursion
           FROM temperature_logs WHERE recorded_at >= {start} AND recorded_at <= {as_of}),
t1 AS (SELECT coalesce(round(count(*) FILTER (WHERE NOT is_excursion) * 100.0 / nullif(count(*), 0), 1), 0.0)
                  AS v FROM u),
t2 AS (SELECT coalesce(round(count(*) FILTER (WHERE temperature >= min_t AND temperature <= max_t) * 100.0
                             / nullif(count(*), 0), 1), 0.0) AS v
       FROM u JOIN thresholds t ON u.location = t.location),
r1 AS (SELECT round(count(raw_material_batch) * 100.0 / greatest(count(*), 1), 1) AS v
       FROM batches WHERE production_date >= {first_day} AND production_date <= {today}),
r2 AS (SELECT coalesce(round(count(*) FILTER (WHERE raw_material_batch IS NOT NULL AND raw_material_batch <> '')
                             * 100.0 / nullif(count(*), 0), 1), 0.0) AS v FROM batches),
s AS (SELECT coalesce(round(count(*) FILTER (WHERE concession_required IS NOT TRUE) * 100.0
                            / nullif(count(*), 0), 1), 100.0) AS v
      FROM batches WHERE production_date >= {first_day} AND production_date <= {today}),
m AS (SELECT 'mean' AS mode, round((t1.v + r1.v) / 2, 1) AS score FROM t1, r1
      UNION ALL SELECT 'weighted2', round(0.4 * t2.v + 0.4 * r2.v, 1) FROM t2, r2
      UNION ALL SELECT 'weighted3', round(0.4 * t2.v + 0.4 * r2.v + 0.2 * s.v, 1) FROM t2, r2, s)
SELECT mode, score, CASE WHEN score >= 85 THEN 'PASS' ELSE 'FAIL' END AS status FROM m
"""
