"""Monitoring gaps, service levels, drift and exposed batches on small made-up tables."""

import random
from datetime import timedelta

import pytest

from builders import D, batches, frame, products, readings, utc
from coldline.operators import monitoring as M
from coldline.operators.temperature import limit_problems
from coldline.sources import schemas
from coldline.sources.tables import read_complete_table

T0 = utc(2025, 3, 1)


def _reading(i, minutes, location="A", temperature=1.0, flag=False):
    at = T0 + timedelta(minutes=minutes)
    return dict(id=i, location=location, temperature=temperature, recorded_at=at, received_at=at, is_excursion=flag)


def test_gaps_are_longer_than_allowed_and_end_at_as_of(spark):
    rows = [_reading(i, m) for i, m in enumerate([0, 15, 29, 45, 46, 200])]
    rows += [_reading(9, 100, temperature=None), _reading(10, 110, temperature=float("nan")), _reading(11, 300)]
    rows += [_reading(20, 205, "B"), _reading(21, 0, "unlisted")]
    limits = frame(spark, schemas.THRESHOLDS, [dict(location=x) for x in ("A", "B", "C")])
    got = M.monitoring_gaps(readings(spark, rows + rows[:3]), limits, T0 + timedelta(minutes=220)).collect()

    def at(minutes):
        return (T0 + timedelta(minutes=minutes)).replace(tzinfo=None)

    found = {(r.location, r.gap_start, r.gap_end, r.minutes, r.ongoing) for r in got}
    assert found == {("A", at(29), at(45), 16.0, False), ("A", at(46), at(200), 154.0, False),
                     ("A", at(200), at(220), 20.0, True), ("C", None, at(220), None, True)}


def test_service_level_covers_days_without_readings(spark):
    rows = [_reading(1, 0), _reading(2, 5, flag=True), _reading(3, 5 * 1440), _reading(4, 6 * 1440, flag=None)]
    got = M.rolling_service_level(readings(spark, rows + rows), days=3).orderBy("day").collect()
    assert [(r.day.day, r.readings, r.in_spec, r.actual, r.met) for r in got] == [
        (1, 2, 1, 50.0, False), (2, 2, 1, 50.0, False), (3, 2, 1, 50.0, False), (4, 0, 0, 0.0, False),
        (5, 0, 0, 0.0, False), (6, 1, 1, 100.0, True), (7, 2, 1, 50.0, False)]


def test_a_shifted_probe_drifts_and_an_unshifted_one_does_not(spark):
    rng = random.Random(6)
    rows = []
    for month, shift in ((3, 0.0), (5, 1.5)):
        for i in range(200):
            at = utc(2025, month, 1 + i % 28, i % 24)
            t = round(rng.gauss(0, 1), 1)
            for location, temperature in (("steady", t), ("moved", t + shift), ("once" if month == 3 else "steady", t)):
                rows.append(dict(id=len(rows), location=location, temperature=temperature, recorded_at=at, received_at=at))
    got = {r.location: r for r in M.reading_drift(readings(spark, rows + rows[:50])).collect()}
    assert set(got) == {"steady", "moved"} and got["moved"].drifted and not got["steady"].drifted
    assert (got["moved"].month, got["moved"].previous_month) == (D(2025, 5, 1), D(2025, 3, 1))
    assert (got["steady"].readings, got["steady"].previous_readings) == (400, 200)


def test_exposed_batches_match_a_nested_loop(spark):
    rng = random.Random(7)
    zones = {1: "A", 2: "B"}
    made = [dict(id=i, product_id=rng.choice([1, 2, 3]), production_date=D(2025, 3, rng.randint(1, 28)), status="In Stock",
                 batch_code="x", stock_kg=1.0) for i in range(40)] + [dict(id=99, product_id=1)]
    events = []
    for _ in range(25):
        start = T0 + timedelta(hours=rng.randint(0, 700))
        hours = rng.choice([0, 1, 24, 200])
        events.append((rng.choice("AB"), start, start + timedelta(hours=hours), 60.0 * hours))
    expected = {}
    for b in made[:40]:
        begin = utc(b["production_date"].year, b["production_date"].month, b["production_date"].day)
        hit = [e for e in events if e[0] == zones.get(b["product_id"]) and e[1] < begin + timedelta(days=6) and e[2] >= begin]
        if hit:
            expected[b["id"]] = (len(hit), max(e[3] for e in hit), max(e[3] for e in hit) > 30)
    got = M.excursion_batch_review(
        batches(spark, made), products(spark, [dict(id=i, storage_zone=z) for i, z in zones.items()]),
        spark.createDataFrame(events, "location string, start_time timestamp, end_time timestamp, duration_minutes double"))
    assert {r.id: (r.excursions, r.longest_minutes, r.review) for r in got.collect()} == expected


def test_missing_repeated_and_unusable_limits_are_reported(spark):
    rows = [_reading(i, i, x) for i, x in enumerate(["fine", "none", "none", "twice", "odd", None])]
    limits = [("fine", 0.0, 1.0), ("twice", 0.0, 1.0), ("twice", 0.0, 2.0), ("odd", 3.0, 1.0), ("idle", 0.0, 1.0)]
    given = frame(spark, schemas.THRESHOLDS, [dict(location=x, min_t=a, max_t=b) for x, a, b in limits])
    assert {tuple(r) for r in limit_problems(readings(spark, rows + rows), given).collect()} == {
        ("none", "no limits", 2), ("twice", "several limits", 1), ("odd", "unusable limits", 1), ("idle", "no readings", 0),
        (None, "no limits", 1)}


def test_limits_without_a_column_are_refused(spark, scratch):
    frame(spark, schemas.THRESHOLDS, [dict(location="A", min_t=0.0)]).drop("max_t").write.parquet(
        f"{scratch}/thresholds.parquet")
    with pytest.raises(ValueError, match="max_t"):
        read_complete_table(spark, scratch, "thresholds")
