"""Exact percentiles of groups of any size.

Spark's own ``percentile`` keeps all distinct values of a group in one task. Here values
are first dealt into ranges that hold about equally many rows of the whole table. Counting
rows per (group, range) shows in which range a wanted rank lies, and only the values of
those ranges are put in order. However large a group is, no task orders more than one
range of it. The ranges only balance the work; the result is exact whatever they are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_RANGES = 512


def value_ranges(rows: DataFrame, value: str, ranges: int) -> list[float]:
    """Increasing limits between which about equally many rows lie, with infinite ends."""
    shares = [i / ranges for i in range(1, ranges)]
    found = rows.agg(F.percentile_approx(value, shares, 10 * ranges)).first()[0]
    return [-float("inf"), *sorted(set(found or [0.0])), float("inf")]


def _ranks(total: Column, share: float) -> tuple[Column, Column, Column]:
    """The 0-based ranks around a percentile, and how far it lies between them."""
    at = (total - 1) * F.lit(share)
    return F.floor(at), F.ceil(at), at - F.floor(at)


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, shares: list[float],
                      ranges: int = VALUE_RANGES) -> DataFrame:
    """(keys, ``percentiles``): linearly interpolated between the two nearest values of each group.

    NULL and NaN values are left out; groups without any other value have no row. With no
    ``keys`` all rows are one group. ``rows`` is read twice.
    """
    rows = rows.select(*keys, F.col(value).cast("double").alias("_value")).where(
        F.col("_value").isNotNull() & ~F.isnan("_value"))
    dealt = Bucketizer(splits=value_ranges(rows, "_value", ranges), inputCol="_value", outputCol="_range")
    counted = dealt.transform(rows).groupBy(*keys, "_range", "_value").agg(F.count(F.lit(1)).alias("_rows"))

    group, everything = Window.partitionBy(*keys), (Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("_in_range").over(
        group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = (counted.groupBy(*keys, "_range").agg(F.sum("_rows").alias("_in_range"))
             .withColumn("_before", before)
             .withColumn("_total", F.sum("_in_range").over(group.orderBy("_range").rowsBetween(*everything))))
    wanted = F.lit(False)
    for share in shares:
        for rank in _ranks(F.col("_total"), share)[:2]:
            wanted = wanted | ((rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_in_range")))
    sizes = sizes.where(wanted).select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                                       F.col("_range").alias("_of_range"), "_before", "_total")

    same = F.col("_range") == F.col("_of_range")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    in_range = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.join(sizes, same).withColumn(
        "_at", F.col("_before") + F.coalesce(F.sum("_rows").over(in_range), F.lit(0)))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_at")) & (rank < F.col("_at") + F.col("_rows")), F.col("_value")))

    picked = []
    for i, share in enumerate(shares):
        low, high, _ = _ranks(F.col("_total"), share)
        picked += [value_at(low).alias(f"_low{i}"), value_at(high).alias(f"_high{i}")]
    percentiles = F.array(*[F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * _ranks(F.col("_total"), s)[2]
                            for i, s in enumerate(shares)])
    return (placed.groupBy(*keys).agg(*picked, F.first("_total").alias("_total"))
            .select(*keys, percentiles.alias("percentiles")))
