"""Links, recalls, subtotals, exports and copies on small made-up tables."""

import os

from pyspark.sql import functions as F

from builders import D, batches, frame, utc
from coldline.operators import linkage, quality, retrieval
from coldline.plans import anonymise, export_tables
from coldline.sources import schemas


def _intakes(spark, rows):
    return frame(spark, schemas.RAW_MATERIALS, rows)


def test_proposed_links_take_the_last_intake_before_production(spark):
    intakes = [dict(id=5, batch_code="r5", supplier="S", intake_date=D(2025, 1, 3)),
               dict(id=4, batch_code=" R4", supplier="S", intake_date=D(2025, 1, 3)),
               dict(id=6, batch_code="R5 ", supplier="S", intake_date=D(2025, 1, 3)),
               dict(id=1, batch_code="R1", supplier="S", intake_date=D(2025, 1, 1)),
               dict(id=2, batch_code=" ", supplier="S", intake_date=D(2025, 1, 4)),
               dict(id=3, batch_code="R3", supplier=" ", intake_date=D(2025, 1, 1))]
    made = [dict(id=1, supplier="S", production_date=D(2025, 1, 5)), dict(id=2, supplier="S", production_date=D(2025, 1, 1)),
            dict(id=3, supplier="S", production_date=D(2024, 1, 1)), dict(id=4, supplier=None, production_date=D(2025, 1, 5)),
            dict(id=5, supplier=" ", production_date=D(2025, 1, 5)), dict(id=6, supplier="S"),
            dict(id=7, supplier="S", production_date=D(2025, 1, 5), raw_material_batch="gone")]
    got = linkage.raw_material_backfill(batches(spark, made), _intakes(spark, intakes)).collect()
    assert {r.id: (r.raw_material_id, r.proposed_code, r.days_before, r.choices) for r in got} == {
        1: (4, " R4", 2, 2), 2: (1, "R1", 0, 1), **{i: (None, None, None, 0) for i in (3, 4, 5, 6)}}


def test_recall_names_customers_stock_and_unmatched_requests(spark):
    made = [dict(id=1, batch_code="F5001A", raw_material_batch="RM1", status="In Stock", stock_kg=5.0),
            dict(id=2, batch_code="f5001a ", raw_material_batch="RM1", status="Despatched", stock_kg=0.0),
            dict(id=3, batch_code="F5002A", raw_material_batch="rm1", status="On Hold", stock_kg=7.0)]
    orders = [dict(id=i, customer=c, production_batch=b, quantity_kg=q, order_date=D(2025, 1, i), status=s)
              for i, c, b, q, s in ((1, "X", "F5001A", 2.0, "Delivered"), (2, "X", "F5002a", None, "In Transit"),
                                    (3, None, "F5002A", 1.0, "Delivered"), (4, "Y", "F5001A", 1.0, "Cancelled"))]
    asked = [dict(request_id=i, code=c) for i, c in enumerate([" f5001a", "RM1", "rm1", "RM9", "F", None, " "])]
    r = linkage.recall(frame(spark, schemas.TRACE_REQUESTS, asked), batches(spark, made),
                       _intakes(spark, [dict(id=1, batch_code="RM1")]), frame(spark, schemas.CUSTOMER_ORDERS, orders))
    assert {(x.request_id, x.customer): (x.orders, x.quantity_kg) for x in r.notices.collect()} == {
        (0, "X"): (1, 2.0), (1, "X"): (2, 2.0), (1, None): (1, 1.0), (2, "X"): (2, 2.0), (2, None): (1, 1.0)}
    assert {(x.request_id, x.batch_id) for x in r.quarantine.collect()} == {(0, 1), (1, 1), (1, 3), (2, 1), (2, 3)}
    assert {x.request_id for x in r.unmatched.collect()} == {3, 4, 5, 6}


def _export(path, text):
    return dict(path=path, content=bytearray(text.encode()), length=len(text), modified_at=utc(2025, 1, 1))


def test_exports_load_once_and_changed_files_replace_their_rows(spark, scratch):
    out = os.path.join(scratch, "tables")
    head = "Room,Reading,Timestamp\n"
    first = [_export("s/temperature/a.csv", head + "A,1.5,13/04/25 01:36\n,GROUP,GROUP\nB,ERR,2025-01-02 03:04:05\nB,2,soon\nB,2,soon\n"),
             _export("s/temperature/b.csv", head + "C,3,03-02-2025\n"),
             _export("s/temperature/c.xlsx", "PK"), _export("s/other/d.csv", head), _export("e.csv", head)]

    def load(files):
        done = export_tables.load_exports(spark, frame(spark, schemas.ERP_EXPORTS, files), out)
        table = export_tables.read_loaded(spark, out, "temperature").orderBy("path", "row").collect()
        return ({r.path: (r.kind, r.loaded, r.rows) for r in done.collect()},
                [(r.path[-5], r.location, r.temperature, r.recorded_at and r.recorded_at.isoformat()) for r in table])

    told, rows = load(first)
    assert told == {"s/temperature/a.csv": ("temperature", True, 4), "s/temperature/b.csv": ("temperature", True, 1),
                    "s/temperature/c.xlsx": ("temperature", False, 0), "s/other/d.csv": ("other", False, 0),
                    "e.csv": (None, False, 0)}
    assert rows == [("a", "A", 1.5, "2025-04-13T01:36:00"), ("a", "B", None, "2025-01-02T03:04:05"), ("a", "B", 2.0, None),
                    ("a", "B", 2.0, None), ("b", "C", 3.0, "2025-02-03T00:00:00")]
    assert load(first) == (told, rows)
    told, rows = load([_export("s/temperature/b.csv", head + "C,4,03-02-2025\nD,5,\n")])
    assert told == {"s/temperature/b.csv": ("temperature", True, 2)}
    assert [r[:3] for r in rows[-2:]] == [("b", "C", 4.0), ("b", "D", 5.0)] and len(rows) == 6


def test_substitutes_are_consistent_and_keep_blanks(spark):
    rows = spark.createDataFrame([("F5001A", "Ann"), (" f5001a", "ann"), ("", " "), (None, None)], "code string, name string")
    got = anonymise.anonymised(rows, {"code": "code", "name": "staff"}, "key").collect()
    assert got[0].code == got[1].code != "F5001A" and got[0].name != got[1].name
    assert tuple(got[2]) == ("", " ") and tuple(got[3]) == (None, None)
    other = anonymise.anonymised(rows, {"code": "code"}, "another key").first()
    assert other.code != got[0].code


def test_unreadable_dates_are_not_in_the_future(spark):
    rows = spark.createDataFrame([(1, "2030-01-01"), (2, "soon"), (3, "2020-01-01 10:00"), (4, None)], "id long, day string")
    rules = [{"field": "day", "check": "not_future", "as_of": "2025-01-01T00:00:00Z"}]
    assert [r.id for r in quality.with_failures(rows, rules).where(F.size("failures") > 0).collect()] == [1]


def test_common_terms_do_not_pair_every_question_with_every_document(spark):
    # Every document has the word "fish", thinly; three have it more densely than any other.
    weights = [("fish", f"d{i}", 0.5 if i < 3 else 0.001) for i in range(500)] + [("ice", "d400", 0.9)]
    wanted = [(q, t, 1.0) for q in range(20) for t in ("fish", "ice")]
    pairs = retrieval.contenders(spark.createDataFrame(wanted, "query long, term string, times double"),
                                 spark.createDataFrame(weights, "term string, path string, weight double"), top_k=3)
    assert {r.path for r in pairs.collect()} == {"d0", "d1", "d2", "d400"} and pairs.count() == 80
