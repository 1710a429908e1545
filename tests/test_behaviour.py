"""Behaviour of single operators on small literal rows, odd rows included."""

import math

from pyspark.sql import functions as F

from builders import D, batches, products, readings, requests, utc
from coldline.functions.codes import decode_batch_code
from coldline.functions.times import whole_days_until
from coldline.operators import (allergens, quality, shelf_life, signals, temperature,
                                )


def _batch(**kw):
    row = dict(id=1, batch_code="F5001A", production_date=D(2025, 1, 1), shift="Day",
               line_number=1, raw_input_kg=100.0, finished_output_kg=85.0, waste_kg=15.0,
               yield_pct=85.0, age_days=3, life_days=7, status="In Stock", alert_flag=False,
               concession_required=False, stock_kg=1.0, stock_units=1, batch_no="1")
    row.update(kw)
    return row


def test_temperature_report_rate_and_copies(spark):
    rows = [dict(id=i, location="Zone A", temperature=t, recorded_at=utc(2025, 1, 1, i),
                 is_excursion=e, received_at=utc(2025, 1, 1, i))
            for i, t, e in [(1, 0.5, False), (2, 9.0, True), (3, float("nan"), None)]]
    r = temperature.temperature_report(readings(spark, rows + rows[:1])).first()
    assert r.total_readings == 3 and r.excursion_count == 1 and r.excursion_rate_pct == 33.33
    assert r.avg_temp_c == 4.75 and r.max_temp_c == 9.0


def test_latest_readings_keep_ties(spark):
    t = utc(2025, 1, 2)
    rows = [dict(id=1, location="Zone A", temperature=1.0, recorded_at=t, received_at=t),
            dict(id=2, location="Zone A", temperature=2.0, recorded_at=t, received_at=t),
            dict(id=3, location="Zone A", temperature=3.0, recorded_at=utc(2025, 1, 1), received_at=t)]
    ids = sorted(r.id for r in temperature.latest_readings(readings(spark, rows + rows)).collect())
    assert ids == [1, 2]


def test_decode_batch_codes(spark):
    df = spark.createDataFrame([("F6001A",), ("d6050c ",), ("Z6001A",), ("F60",), (None,)], "c string")
    r = df.select(decode_batch_code(F.col("c")).alias("d")).select("d.*").collect()
    assert (r[0].product_type, r[0].year, r[0].julian_day, r[0].shelf_life_days) == ("Fresh", 2026, 1, 19)
    assert r[0].pack_date == D(2026, 1, 1) and r[0].use_by_date == D(2026, 1, 20)
    assert (r[1].code, r[1].product_type, r[1].julian_day, r[1].storage) == ("D6050C", "Defrost", 50, "Zone B")
    assert r[1].use_by_date == D(2026, 3, 2)
    assert all(x.product_type is None for x in r[2:])


def test_whole_days_truncate_toward_zero(spark):
    df = spark.createDataFrame([(D(2025, 1, 2),), (D(2025, 1, 1),), (D(2024, 12, 30),)], "d date")
    got = [r[0] for r in df.select(whole_days_until(F.col("d"), "2025-01-01T12:00:00Z")).collect()]
    assert got == [0, 0, -2]


def test_allergen_split_and_counts(spark):
    p = products(spark, [dict(id=1, name="A", allergens="Fish"),
                         dict(id=2, name="B", allergens="Fish, Sulphites,"),
                         dict(id=3, name="C", allergens=""), dict(id=4, name="D", allergens=None),
                         dict(id=5, name="E", allergens="fish;Milk")])
    counts = {r.allergen: r.products for r in allergens.allergen_summary(p).collect()}
    assert counts == {"Fish": 2, "Sulphites": 1, "fish;Milk": 1}
    m = allergens.allergen_matrix(p).collect()
    assert len(m) == 5 * 3
    assert {(r.product_id, r.allergen) for r in m if r.mark == "Y"} == {
        (1, "Fish"), (2, "Fish"), (2, "Sulphites"), (5, "fish;Milk")}
    assert {r.product_id: r.total_allergens for r in m}[3] == 0
    hits = [r.id for r in allergens.products_with_allergen(p, "SULPH").collect()]
    assert hits == [2]


def test_golden_signals_percentiles_and_errors(spark):
    rows = [dict(request_id=i, ts=utc(2025, 1, 1, 0, 0, i), route="/batches",
                 duration_ms=float(i), status_code=200) for i in range(1, 11)]
    rows.append(dict(request_id=11, ts=utc(2025, 1, 1, 0, 0, 11), route="/x", duration_ms=5.0,
                     status_code=404))
    rows.append(dict(request_id=12, ts=utc(2025, 1, 1, 0, 0, 12), route="/metrics",
                     duration_ms=500.0, status_code=500))
    rows.append(rows[0])  # a request logged twice
    r = signals.golden_signals(requests(spark, rows), "2025-01-01T00:01:00Z", 600).first()
    assert r.total_requests == 11 and r.error_count == 0 and r.error_rate == 0.0
    only = requests(spark, rows[:10])
    assert signals.golden_signals(only, "2025-01-01T00:01:00Z", 600).first().p50 == 5.5
    empty = signals.golden_signals(only, "2024-01-01T00:00:00Z", 600).first()
    assert (empty.total_requests, empty.p50, empty.p99, empty.error_rate) == (0, 0.0, 0.0, 0.0)


def test_validation_rules(spark):
    df = batches(spark, [_batch(id=1), _batch(id=2, batch_code=" f5001a", raw_input_kg=-1.0,
                                              yield_pct=float("nan")),
                         _batch(id=3, batch_code=None, finished_output_kg=None, yield_pct=100.0)])
    v = {(r.id, r.field, r.rule) for r in quality.validate_batches(df).collect()}
    assert v == {(2, "batch_code", "regex"), (2, "raw_input_kg", "positive"),
                 (2, "yield_pct", "numeric_range"), (3, "batch_code", "regex"),
                 (3, "finished_output_kg", "positive")}
    s = quality.validation_summary([("batches", df, quality.validate_batches(df))]).first()
    assert (s.total_rows, s.passed_rows, s.failed_rows, s.violations, s.status) == (3, 1, 2, 5, "FAIL")


def test_reading_rules_not_future_and_blank_location(spark):
    rows = [dict(id=1, location="  ", temperature=1.0, recorded_at=utc(2025, 1, 2), received_at=utc(2025, 1, 2)),
            dict(id=2, location="Zone A", temperature=85.0, recorded_at=None, received_at=utc(2025, 1, 2))]
    v = {(r.id, r.field) for r in quality.validate_readings(readings(spark, rows), "2025-01-01T00:00:00Z").collect()}
    assert v == {(1, "location"), (1, "recorded_at"), (2, "temperature")}


def test_shelf_life_summary_pct_and_empty(spark):
    rows = [_batch(id=i, concession_required=(i == 0)) for i in range(5)]
    r = shelf_life.shelf_life_summary(batches(spark, rows), "2025-01-10T00:00:00Z").first()
    assert (r.total_batches, r.concessions, r.compliance_pct) == (5, 1, 80.0)
    e = shelf_life.shelf_life_summary(batches(spark, rows), "2030-01-01T00:00:00Z").first()
    assert (e.total_batches, e.compliance_pct) == (0, 100.0)


def test_sequential_rank_over_small_blocks_equals_sort(spark):
    import random
    from coldline.operators.shelf_life import sequential_rank
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["standard", "normal"]), rnd.choice([None, D(2025, 1, 1), D(2025, 1, 2)]))
            for i in range(200)]
    df = spark.createDataFrame(rows, "id long, shelf_life_type string, use_by_date date")
    ranked = sequential_rank(
        df, buckets=[F.when(F.col("shelf_life_type") == "standard", 0).otherwise(1),
                     F.coalesce(F.unix_date("use_by_date"), F.lit(-(1 << 30))),
                     F.floor(F.col("id") / 7)],
        within=[F.col("id")])
    got = {r.id: r.fefo_rank for r in ranked.collect()}
    order = sorted(rows, key=lambda r: (r[1] != "standard", r[2] is not None, r[2] or D(1, 1, 1), r[0]))
    assert got == {r[0]: i for i, r in enumerate(order, 1)}


def test_fefo_orders_standard_first_and_missing_use_by_first(spark):
    p = products(spark, [dict(id=1, name="A", shelf_life_type="normal", certification="GG"),
                         dict(id=2, name="B", shelf_life_type="standard", certification="MSC")])
    b = batches(spark, [_batch(id=10, product_id=1, use_by_date=D(2025, 1, 2)),
                        _batch(id=11, product_id=2, use_by_date=D(2025, 1, 9)),
                        _batch(id=12, product_id=1, use_by_date=None),
                        _batch(id=13, product_id=1, use_by_date=D(2025, 1, 3), stock_kg=0.0),
                        _batch(id=14, product_id=3, use_by_date=D(2025, 1, 3))])
    got = {r.id: (r.fefo_rank, r.days_left, r.urgency, r.action)
           for r in shelf_life.fefo_despatch(b, p, "2025-01-01T12:00:00Z").collect()}
    assert got == {11: (1, 7, "GREEN", ""), 12: (2, None, "GREEN", ""),
                   10: (3, 0, "EXPIRED", "CONCESSION REQUIRED")}


def test_approximate_percentiles_are_actual_values_close_in_rank(spark):
    import math
    import random
    rnd = random.Random(11)
    durations = [round(rnd.expovariate(1 / 40), 3) for _ in range(3000)]
    rows = [dict(request_id=i, ts=utc(2025, 2, 1, i % 24, i % 60), route="/batches",
                 duration_ms=d, status_code=200) for i, d in enumerate(durations)]
    rows += rows[:30]  # requests logged twice
    r = signals.latency_percentiles_approx(requests(spark, rows)).first()
    values = sorted(durations)
    n = len(values)
    assert r.requests == n
    for p, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
        exact = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n


def test_percentages_and_means_on_a_tie_round_up(spark):
    from coldline.functions.numbers import mean_of_scores, pct
    row = spark.range(1).select(pct(F.lit(23), F.lit(80), 1).alias("p"),
                                F.round(mean_of_scores(F.lit(80.1), F.lit(80.8)), 1).alias("m")).first()
    assert (row.p, row.m) == (28.8, 80.5)


def test_catalog_refresh_replaces_its_tables(spark, data_root):
    import os
    from coldline.plans import standard
    first, again, other = (standard.compliance_tables_refresh(spark, os.path.join(data_root, folder)).collect()
                           for folder in ("sf0.001", "sf0.001", "odd"))
    assert sorted(first) == sorted(again) != sorted(other)
    assert [d.name for d in spark.catalog.listDatabases("compliance*")] == ["compliance"]
    view = spark.catalog.getTable("compliance.temp_anomalies")
    assert view.tableType == "VIEW" and not view.isTemporary
