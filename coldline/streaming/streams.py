"""Structured Streaming jobs: reading ingest, excursion alerts, rolling golden signals.

All three read their source as a file stream with a declared schema and keep
progress in a checkpoint. Each micro-batch is written by ``foreachBatch`` in
a way that is safe to repeat: Spark re-runs the last batch after a restart,
so a batch either anti-joins against what is already stored (readings,
alerts) or overwrites partitions of its own number (golden signals). State therefore never grows with the history, unlike an
unbounded ``dropDuplicates`` or an aggregation whose watermark would have to
exceed the longest delay to keep late rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldline.functions.numbers import count_if
from coldline.functions.times import floor_div, trunc_div, utc_date
from coldline.operators.signals import DASHBOARD_ROUTE, ERROR_STATUS
from coldline.operators.temperature import clean_readings, limits, out_of_limits, severity
from coldline.sources.schemas import REQUEST_LOG, TEMPERATURE_LOGS

PARTITION = "part_date"
#: Length of a golden-signals window; one starts every minute.
SIGNAL_MINUTES = 10


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def file_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and options by which a stream reads a table kept as a folder or as one file."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return path, {}
    return os.path.dirname(path), {"pathGlobFilter": os.path.basename(path)}


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _days(df: DataFrame) -> list:
    """Distinct partition dates of a micro-batch (bounded by the calendar)."""
    return [r[0] for r in df.select(PARTITION).distinct().collect()]


def _append_new(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append rows whose (day, id) is not yet stored; repeating a batch adds nothing."""
    rows = rows.dropDuplicates(["id"])
    if path_exists(spark, table):
        days = _days(rows)
        if not days:
            return
        stored = (spark.read.schema(f"id long, {PARTITION} date").parquet(table)
                  .where(F.col(PARTITION).isin(days)))
        rows = rows.join(stored, [PARTITION, "id"], "left_anti")
    _rebalanced(rows).write.mode("append").partitionBy(PARTITION).parquet(table)


def _rebalanced(rows: DataFrame) -> DataFrame:
    """Group rows by day for few output files; AQE splits a day that is too large."""
    return rows.hint("rebalance", PARTITION)


def readings_stream(spark: SparkSession, source: str, **options: str) -> DataFrame:
    return spark.readStream.schema(TEMPERATURE_LOGS).options(**options).parquet(source)


def start_reading_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                         available_now: bool = False, processing_time: str | None = None,
                         **source_options: str) -> StreamingQuery:
    """Load readings into a clean table: each id once, NaN as NULL, with lateness."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lateness = trunc_div(F.unix_micros("received_at") - F.unix_micros("recorded_at"), 1_000_000)
        rows = (clean_readings(batch)
                .withColumn("lateness_seconds", lateness.cast("long"))
                .withColumn(PARTITION, utc_date(F.col("recorded_at"))))
        _append_new(batch.sparkSession, rows, table)

    return _start(readings_stream(spark, source, **source_options), handle, checkpoint,
                  available_now, processing_time)


def start_excursion_alerts(spark: SparkSession, source: str, thresholds: DataFrame, table: str,
                           checkpoint: str, available_now: bool = False,
                           processing_time: str | None = None,
                           **source_options: str) -> StreamingQuery:
    """Alert once per reading outside its location's limits, as readings arrive.

    Alerts are sparse, so their table is partitioned by month rather than day.
    """
    lim = limits(thresholds)

    def handle(batch: DataFrame, batch_id: int) -> None:
        t, lo, hi = F.col("temperature"), F.col("min_t"), F.col("max_t")
        alerts = (clean_readings(batch.select("id", "location", "temperature", "recorded_at"))
                  .join(lim, "location")
                  .where(out_of_limits(t, lo, hi))
                  .select("id", "location", "temperature", "recorded_at",
                          lo.alias("threshold_min"), hi.alias("threshold_max"),
                          severity(t, lo, hi).alias("severity"),
                          F.trunc(utc_date(F.col("recorded_at")), "month").alias(PARTITION)))
        _append_new(batch.sparkSession, alerts, table)

    return _start(readings_stream(spark, source, **source_options), handle, checkpoint,
                  available_now, processing_time)


def start_golden_signals(spark: SparkSession, source: str, store: str, table: str,
                         checkpoint: str, available_now: bool = False,
                         processing_time: str | None = None,
                         **source_options: str) -> StreamingQuery:
    """Golden signals over sliding ten-minute windows, every minute, late rows included.

    ``store`` keeps panes: per minute, how many new requests took how long. Each batch adds
    its own panes there, then merges the panes of the windows it touches, ten for each, and
    writes those windows anew to ``table``; other windows are neither read nor written.
    :func:`read_golden_signals` takes the latest row of each window. All that a batch writes
    lies in partitions of its own number, so that repeating it after a stop replaces them.
    """
    stream = spark.readStream.schema(REQUEST_LOG).options(**source_options).parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        minute = floor_div(F.unix_micros("ts"), 60_000_000)
        rows = (batch.where(F.col("route") != DASHBOARD_ROUTE)
                .select("request_id", minute.alias("minute"), "duration_ms",
                        (F.col("status_code") >= ERROR_STATUS).alias("error"),
                        utc_date(F.col("ts")).alias(PARTITION)).distinct())
        days = _days(rows)
        if not days:
            return
        seen = _earlier(session, os.path.join(store, "requests"), SEEN_REQUESTS, days, batch_id)
        new = rows.join(seen.select(PARTITION, "request_id"), [PARTITION, "request_id"], "left_anti")
        _write_batch(new, os.path.join(store, "requests"), batch_id)
        new = session.read.schema(SEEN_REQUESTS).parquet(os.path.join(store, "requests")).where(
            F.col(PARTITION).isin(days) & (F.col("batch") == batch_id))
        _write_batch(new.groupBy(PARTITION, "minute", "duration_ms").agg(
            F.count(F.lit(1)).alias("requests"), count_if(F.col("error")).alias("errors")),
            os.path.join(store, "panes"), batch_id)

        windows = F.explode(F.sequence(F.col("minute") - SIGNAL_MINUTES + 1, F.col("minute"))).alias("window")
        touched = new.select("minute").distinct().select(windows).distinct()
        near = sorted({d + timedelta(days=k) for d in days for k in (-1, 0, 1)})
        panes = _earlier(session, os.path.join(store, "panes"), PANES, near, batch_id + 1)
        latency = F.percentile("duration_ms", [0.5, 0.95, 0.99], F.col("requests"))
        total, errors = F.sum("requests"), F.sum("errors")
        result = (panes.select("duration_ms", "requests", "errors", windows).join(touched, "window")
                  .groupBy("window").agg(total.alias("total_requests"), errors.alias("error_count"),
                                         F.round(errors / total, 4).alias("error_rate"), latency.alias("_p"))
                  .select(F.timestamp_seconds(F.col("window") * 60).alias("window_start"),
                          F.timestamp_seconds((F.col("window") + SIGNAL_MINUTES) * 60).alias("window_end"),
                          "total_requests", F.round(F.col("total_requests") / (60.0 * SIGNAL_MINUTES), 4).alias("rps"),
                          "error_count", "error_rate",
                          *[F.round(F.col("_p")[i], 2).alias(name) for i, name in enumerate(("p50", "p95", "p99"))]))
        _write_batch(result.withColumn(PARTITION, utc_date(F.col("window_start"))), table, batch_id)

    return _start(stream, handle, checkpoint, available_now, processing_time)


SIGNALS = ("window_start timestamp, window_end timestamp, total_requests long, rps double, error_count long, "
           "error_rate double, p50 double, p95 double, p99 double")
SEEN_REQUESTS = f"request_id long, minute long, duration_ms double, error boolean, {PARTITION} date, batch long"
PANES = f"minute long, duration_ms double, requests long, errors long, {PARTITION} date, batch long"


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one batch by day; what an interrupted run of the same batch wrote is replaced."""
    (_rebalanced(rows.withColumn("batch", F.lit(batch_id).cast("long"))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION, "batch").parquet(path))


def _earlier(spark: SparkSession, path: str, columns: str, days: list, batch_id: int) -> DataFrame:
    """What batches before this number wrote for the given days."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path).where(F.col(PARTITION).isin(days) & (F.col("batch") < batch_id))


def read_golden_signals(spark: SparkSession, table: str) -> DataFrame:
    """The latest result of every window."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], SIGNALS)
    columns = spark.createDataFrame([], SIGNALS).columns
    latest = F.max_by(F.struct(*columns[1:]), "batch").alias("latest")
    return (spark.read.schema(f"{SIGNALS}, {PARTITION} date, batch long").parquet(table)
            .groupBy("window_start").agg(latest).select("window_start", "latest.*"))


def read_output(spark: SparkSession, table: str, columns: str) -> DataFrame:
    """What a stream wrote; ``columns`` (names and types) also serves a table without rows yet."""
    empty = spark.createDataFrame([], columns)
    if not path_exists(spark, table):
        return empty
    return spark.read.schema(f"{columns}, {PARTITION} date").parquet(table).select(*empty.columns)


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now run and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_folders(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name) for name in ("checkpoint", "store", "table")}


# Reference SQL for the final contents of the stream outputs.

READING_INGEST_SQL = """
SELECT DISTINCT ON (id) id, location,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       recorded_at, recorded_by, is_excursion, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(recorded_at)) / 1000000.0) AS BIGINT)
           AS lateness_seconds
FROM temperature_logs
"""

EXCURSION_ALERTS_SQL = """
SELECT DISTINCT ON (id) id, l.location, temperature, recorded_at, min_t AS threshold_min,
       max_t AS threshold_max,
       CASE WHEN abs(temperature - (min_t + max_t) / 2) > max_t - min_t THEN 'CRITICAL'
            ELSE 'WARNING' END AS severity
FROM temperature_logs l JOIN thresholds t ON l.location = t.location
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
  AND (temperature < min_t OR temperature > max_t)
"""

GOLDEN_SIGNALS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log WHERE route <> '/metrics'),
w AS (SELECT time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
             - INTERVAL (k) MINUTE AS window_start, r.*
      FROM r, range(0, 10) s(k)),
g AS (SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n,
             count(*) FILTER (WHERE status_code >= 500) AS e,
             quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.95) AS p95,
             quantile_cont(duration_ms, 0.99) AS p99
      FROM w GROUP BY window_start)
SELECT window_start, window_end, n AS total_requests, round(n / 600.0, 4) AS rps,
       CAST(e AS BIGINT) AS error_count, round(e / n, 4) AS error_rate,
       round(p50, 2) AS p50, round(p95, 2) AS p95, round(p99, 2) AS p99
FROM g
"""
