"""Service golden signals from the request log: traffic, errors, latency.

Dashboard polls ('/metrics') are excluded from the service view; a request
logged twice counts once. Percentiles are exact and linearly interpolated, except
in the daily report, which uses the mergeable ``percentile_approx`` sketch.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldline.functions.numbers import count_if
from coldline.functions.times import to_utc, ts_lit, utc_date
from coldline.operators.percentiles import exact_percentiles

DASHBOARD_ROUTE = "/metrics"
ERROR_STATUS = 500
ALARM_ERROR_RATE = 0.01
ALARM_WINDOW = "10 minutes"
APPROX_ACCURACY = 10_000


def service_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("route") != DASHBOARD_ROUTE)


def in_window(requests: DataFrame, as_of: datetime | str, window_seconds: int) -> DataFrame:
    start = to_utc(as_of) - timedelta(seconds=window_seconds)
    return requests.where((F.col("ts") >= F.lit(start)) & (F.col("ts") <= ts_lit(as_of)))


def error_signals() -> list[Column]:
    """Requests, errors and error rate of one group."""
    total, errors = F.count(F.lit(1)), count_if(F.col("status_code") >= ERROR_STATUS)
    return [total.alias("total_requests"), errors.alias("error_count"),
            F.coalesce(F.round(F.try_divide(errors, total), 4), F.lit(0.0)).alias("error_rate")]


def golden_signals(requests: DataFrame, as_of: datetime | str,
                   window_seconds: int = 600) -> DataFrame:
    """One row of traffic, errors and latency over the window ending at as_of."""
    rows = in_window(service_requests(requests), as_of, window_seconds).distinct()
    latency = exact_percentiles(rows, [], "duration_ms", [0.5, 0.95, 0.99])
    return (rows.agg(*error_signals()).join(latency, how="left")
            .select("total_requests", F.round(F.col("total_requests") / float(window_seconds), 4).alias("rps"),
                    "error_count", "error_rate",
                    *[F.coalesce(F.round(F.col("percentiles")[i], 2), F.lit(0.0)).alias(name)
                      for i, name in enumerate(("p50", "p95", "p99"))]))


GOLDEN_SIGNALS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log
           WHERE route <> '/metrics' AND ts >= {start_w} AND ts <= {as_of})
SELECT count(*) AS total_requests, round(count(*) / {w}.0, 4) AS rps,
       CAST(count(*) FILTER (WHERE status_code >= 500) AS BIGINT) AS error_count,
       coalesce(round(count(*) FILTER (WHERE status_code >= 500) / nullif(count(*), 0), 4), 0.0)
           AS error_rate,
       coalesce(round(quantile_cont(duration_ms, 0.5), 2), 0.0) AS p50,
       coalesce(round(quantile_cont(duration_ms, 0.95), 2), 0.0) AS p95,
       coalesce(round(quantile_cont(duration_ms, 0.99), 2), 0.0) AS p99
FROM r
"""


def golden_signals_by_route(requests: DataFrame, as_of: datetime | str,
                            window_seconds: int = 600) -> DataFrame:
    """Per-route count, errors, error rate, median and 95th percentile latency."""
    rows = in_window(service_requests(requests), as_of, window_seconds).distinct()
    latency = exact_percentiles(rows, ["route"], "duration_ms", [0.5, 0.95])
    return (rows.groupBy("route").agg(*error_signals()).join(latency, "route")
            .select("route", F.col("total_requests").alias("count"), "error_count", "error_rate",
                    F.round(F.col("percentiles")[0], 2).alias("p50"), F.round(F.col("percentiles")[1], 2).alias("p95")))


GOLDEN_SIGNALS_BY_ROUTE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log
           WHERE route <> '/metrics' AND ts >= {start_w} AND ts <= {as_of})
SELECT route, count(*) AS count,
       CAST(count(*) FILTER (WHERE status_code >= 500) AS BIGINT) AS error_count,
       round(count(*) FILTER (WHERE status_code >= 500) / count(*), 4) AS error_rate,
       round(quantile_cont(duration_ms, 0.5), 2) AS p50,
       round(quantile_cont(duration_ms, 0.95), 2) AS p95
FROM r GROUP BY route
"""


def error_rate_alarms(requests: DataFrame, threshold: float = ALARM_ERROR_RATE) -> DataFrame:
    """Fixed ten-minute windows whose service error rate exceeded the alarm level."""
    rows = service_requests(requests.select("request_id", "ts", "route", "status_code")) \
        .distinct()
    total = F.count(F.lit(1))
    errors = count_if(F.col("status_code") >= ERROR_STATUS)
    return (rows.groupBy(F.window("ts", ALARM_WINDOW).alias("w"))
            .agg(total.alias("total_requests"), errors.alias("error_count"))
            .where(F.col("error_count") / F.col("total_requests") > F.lit(threshold))
            .select(F.col("w.start").alias("window_start"), "total_requests", "error_count",
                    F.round(F.col("error_count") / F.col("total_requests"), 4).alias("error_rate")))


ERROR_RATE_ALARMS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log WHERE route <> '/metrics'),
w AS (SELECT time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
             count(*) AS total_requests,
             count(*) FILTER (WHERE status_code >= 500) AS error_count
      FROM r GROUP BY 1)
SELECT window_start, total_requests, CAST(error_count AS BIGINT) AS error_count,
       round(error_count / total_requests, 4) AS error_rate
FROM w WHERE error_count / total_requests > 0.01
"""


def latency_percentiles_approx(requests: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate daily p50/p95/p99 latency per route over the whole log.

    ``percentile_approx`` keeps a bounded, mergeable summary per group, so a
    route carrying a large share of the traffic is combined from partial
    summaries; the rank error is at most ``requests / accuracy``.
    """
    rows = requests.select("request_id", "ts", "route", "duration_ms").distinct()
    p = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy(utc_date(F.col("ts")).alias("day"), "route")
            .agg(F.count(F.lit(1)).alias("requests"), p.alias("_p"))
            .select("day", "route", "requests", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99")))
