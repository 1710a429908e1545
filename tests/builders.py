"""Small frames with the declared table schemas, built from partial rows."""

from datetime import date, datetime, timezone

from coldline.sources import schemas


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def batches(spark, rows):
    return frame(spark, schemas.BATCHES, rows)


def products(spark, rows):
    return frame(spark, schemas.PRODUCTS, rows)


def readings(spark, rows):
    return frame(spark, schemas.TEMPERATURE_LOGS, rows)


def requests(spark, rows):
    return frame(spark, schemas.REQUEST_LOG, rows)


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


D = date
