"""Streams over a source folder that grows between runs, with a restart in between."""

import os
from datetime import timedelta

import duckdb

from builders import frame, readings, requests, utc
from coldline.sources import schemas
from coldline.streaming import streams
from frames import _close, _key, _norm


def _write(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _reading_rows():
    t0 = utc(2025, 3, 1)
    rows = []
    for i in range(60):
        t = [0.5, 3.0, None, float("nan"), -127.0][i % 5]
        rows.append(dict(id=i, location=["Zone A", "Zone B", "zone a"][i % 3], temperature=t,
                         recorded_at=t0 + timedelta(hours=i * 7),
                         received_at=t0 + timedelta(hours=i * 7, seconds=90 + i),
                         is_excursion=t is not None and t != 0.5))
    return rows


def test_ingest_and_alerts_survive_restart(spark, scratch):
    src = os.path.join(scratch, "source")
    rows = _reading_rows()
    first, second = rows[:35], rows[30:] + rows[:5]  # the second delivery repeats readings
    _write(readings(spark, first), src, "part1")
    limits = frame(spark, schemas.THRESHOLDS, [dict(location="Zone A", min_t=-1.0, max_t=1.0),
                                               dict(location="Zone B", min_t=0.0, max_t=5.0)])
    f = streams.stream_folders(os.path.join(scratch, "ingest"))
    a = streams.stream_folders(os.path.join(scratch, "alerts"))
    for _ in range(2):
        streams.run_available(streams.start_reading_ingest(
            spark, src, f["table"], f["checkpoint"], available_now=True, recursiveFileLookup="true"))
        streams.run_available(streams.start_excursion_alerts(
            spark, src, limits, a["table"], a["checkpoint"], available_now=True,
            recursiveFileLookup="true"))
        if not os.path.exists(os.path.join(src, "part2")):
            _write(readings(spark, second), src, "part2")
    table = spark.read.parquet(f["table"]).collect()
    assert sorted(r.id for r in table) == list(range(60))
    by_id = {r.id: r for r in table}
    assert by_id[3].temperature is None and by_id[1].lateness_seconds == 91
    alerts = spark.read.parquet(a["table"]).collect()
    want = {r["id"] for r in rows if r["location"] in ("Zone A", "Zone B")
            and r["temperature"] is not None and r["temperature"] == r["temperature"]
            and not ((-1.0 if r["location"] == "Zone A" else 0.0) <= r["temperature"]
                     <= (1.0 if r["location"] == "Zone A" else 5.0))}
    assert sorted(r.id for r in alerts) == sorted(want)


def test_golden_signals_stream_includes_late_rows(spark, scratch):
    src = os.path.join(scratch, "requests")
    t0 = utc(2025, 5, 1, 23, 50)
    rows = [dict(request_id=i, ts=t0 + timedelta(seconds=37 * i), route=["/a", "/metrics"][i % 4 == 0],
                 duration_ms=float(i % 13), status_code=[200, 500][i % 7 == 0]) for i in range(80)]
    late = [dict(r, request_id=1000 + r["request_id"]) for r in rows[:10]]
    _write(requests(spark, rows[10:]), src, "part1")
    f = streams.stream_folders(os.path.join(scratch, "signals"))
    for _ in range(2):
        streams.run_available(streams.start_golden_signals(
            spark, src, f["store"], f["table"], f["checkpoint"], available_now=True,
            recursiveFileLookup="true"))
        if not os.path.exists(os.path.join(src, "part2")):
            _write(requests(spark, late + rows[10:15]), src, "part2")
    got = sorted((tuple(_norm(v, 9) for v in r) for r in streams.read_golden_signals(spark, f["table"]).collect()), key=_key)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW request_log AS SELECT * FROM read_parquet('{src}/*/*.parquet')")
    want = sorted((tuple(_norm(v, 9) for v in r)
                   for r in con.execute(streams.GOLDEN_SIGNALS_STREAM_SQL).fetchall()), key=_key)
    assert len(got) == len(want) and all(_close(w, g) for w, g in zip(want, got))


def test_a_batch_rewrites_only_the_windows_it_touches(spark, scratch):
    src = os.path.join(scratch, "requests")
    at = [utc(2025, 5, 1, 8), utc(2025, 5, 1, 20), utc(2025, 5, 1, 8, 0, 30)]
    rows = [dict(request_id=i, ts=t, route="/a", duration_ms=10.0 * i, status_code=200) for i, t in enumerate(at)]
    f = streams.stream_folders(os.path.join(scratch, "signals"))
    for number, part in enumerate((rows[:2], rows[2:] + rows[1:2])):  # the second delivery repeats a request
        _write(requests(spark, part), src, f"part{number}")
        streams.run_available(streams.start_golden_signals(
            spark, src, f["store"], f["table"], f["checkpoint"], available_now=True, recursiveFileLookup="true"))
    written = spark.read.parquet(f["table"]).groupBy("batch").count().collect()
    assert {r.batch: r["count"] for r in written} == {0: 20, 1: 10}
    final = {r.window_start: r.total_requests for r in streams.read_golden_signals(spark, f["table"]).collect()}
    assert len(final) == 20 and sorted(final.values()) == [1] * 10 + [2] * 10


def test_alerts_after_a_first_batch_without_any(spark, scratch):
    src = os.path.join(scratch, "source")
    limits = frame(spark, schemas.THRESHOLDS, [dict(location="Zone A", min_t=-1.0, max_t=1.0)])
    a = streams.stream_folders(os.path.join(scratch, "alerts"))
    found = []
    for i, t in enumerate((0.0, 9.0, 0.5)):
        _write(readings(spark, [dict(id=i, location="Zone A", temperature=t, recorded_at=utc(2025, 3, 1),
                                     received_at=utc(2025, 3, 1))]), src, f"part{i}")
        streams.run_available(streams.start_excursion_alerts(
            spark, src, limits, a["table"], a["checkpoint"], available_now=True, recursiveFileLookup="true"))
        found.append([r.id for r in streams.read_output(spark, a["table"], "id long").collect()])
    assert found == [[], [1], [1]]


def test_stream_source_of_a_folder_and_of_one_file(spark, scratch):
    folder = os.path.join(scratch, "readings.parquet")
    spark.range(3).write.parquet(folder)
    assert streams.file_source(spark, folder) == (folder, {})
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert streams.file_source(spark, os.path.join(folder, part)) == (folder, {"pathGlobFilter": part})


def test_output_of_a_stream_that_wrote_nothing_is_empty(spark, scratch):
    assert streams.read_output(spark, os.path.join(scratch, "none"), "id long").collect() == []
