"""Allergen declarations: vocabulary, product matrix, counts, search, changeovers.

Declarations are free text. The matrix and counts split on commas only and
keep case, so '' and 'Fish;Milk' stay as written; the changeover check reads
them more loosely (commas and semicolons, lower case) because it compares
what physically went down a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldline.functions.codes import strip_ws
from coldline.operators.sequence import global_positions

def segments(allergens: Column) -> Column:
    """Comma-separated segments, trimmed, empty ones dropped (NULL -> empty array)."""
    parts = F.transform(F.split(F.coalesce(allergens, F.lit("")), ","), lambda x: strip_ws(x))
    return F.filter(parts, lambda x: x != "")


def allergen_set(allergens: Column) -> Column:
    """Lower-cased allergen set split on commas and semicolons."""
    parts = F.transform(F.split(F.coalesce(allergens, F.lit("")), "[,;]"),
                        lambda x: F.lower(strip_ws(x)))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def product_allergens(products: DataFrame) -> DataFrame:
    """(product_id, allergen) pairs, one per distinct declared segment."""
    return (products.select(F.col("id").alias("product_id"),
                            F.explode(F.array_distinct(segments(F.col("allergens"))))
                            .alias("allergen")))


def allergen_list(products: DataFrame) -> DataFrame:
    """Distinct allergen names declared across all products."""
    return product_allergens(products).select("allergen").distinct()


ALLERGEN_LIST_SQL = """
SELECT DISTINCT trim(a, ' \t\n\r') AS allergen
FROM (SELECT unnest(string_split(allergens, ',')) AS a FROM products
      WHERE allergens IS NOT NULL AND allergens <> '') s
WHERE trim(a, ' \t\n\r') <> ''
"""


def allergen_vocabulary(products: DataFrame) -> list[str]:
    """Sorted distinct allergen names, the column list a pivot needs up front.
    """
    return [r.allergen for r in allergen_list(products).orderBy("allergen").collect()]


def allergen_matrix_wide(products: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Products by allergen with 'Y' or '' marks, one column per allergen.

    Allergen names keep their case ('Fish' and 'fish' are two columns), so the
    pivot works on positions in the vocabulary and names are attached last.
    """
    names = allergen_vocabulary(products) if names is None else names
    segs = F.array_distinct(segments(F.col("allergens")))
    return products.select(
        F.col("id").alias("product_id"), "name", "species", "category",
        *[F.when(F.array_contains(segs, F.lit(n)), "Y").otherwise("").alias(n) for n in names],
        F.size(segments(F.col("allergens"))).cast("int").alias("total_allergens"))


def allergen_matrix(products: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Long form of the matrix: one row per (product, allergen) with its mark.

    Each product row is expanded over the vocabulary (a bounded literal
    list), so the matrix is a narrow map over products with no join.
    """
    names = allergen_vocabulary(products) if names is None else names
    segs = F.array_distinct(segments(F.col("allergens")))
    vocab = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    return (products
            .select(F.col("id").alias("product_id"), "name", "species", "category",
                    segs.alias("_segs"),
                    F.size(segments(F.col("allergens"))).cast("int").alias("total_allergens"),
                    F.explode(vocab).alias("allergen"))
            .select("product_id", "name", "species", "category", "allergen",
                    F.when(F.array_contains("_segs", F.col("allergen")), "Y").otherwise("")
                    .alias("mark"), "total_allergens"))


ALLERGEN_MATRIX_SQL = """
WITH seg AS (
  SELECT id, trim(a, ' \t\n\r') AS allergen
  FROM (SELECT id, unnest(string_split(allergens, ',')) AS a FROM products
        WHERE allergens IS NOT NULL AND allergens <> '') s
  WHERE trim(a, ' \t\n\r') <> ''),
vocab AS (SELECT DISTINCT allergen FROM seg),
tot AS (SELECT p.id, CAST(count(s.allergen) AS INTEGER) AS total_allergens
        FROM products p LEFT JOIN seg s ON s.id = p.id GROUP BY p.id)
SELECT p.id AS product_id, p.name, p.species, p.category, v.allergen,
       CASE WHEN EXISTS (SELECT 1 FROM seg s WHERE s.id = p.id AND s.allergen = v.allergen)
            THEN 'Y' ELSE '' END AS mark,
       t.total_allergens
FROM products p CROSS JOIN vocab v JOIN tot t ON t.id = p.id
"""


def allergen_summary(products: DataFrame, category: str | None = None) -> DataFrame:
    """Number of products containing each allergen (optionally one category)."""
    rows = products if category is None else products.where(F.col("category") == F.lit(category))
    return (product_allergens(rows).groupBy("allergen")
            .agg(F.countDistinct("product_id").alias("products")))


ALLERGEN_SUMMARY_SQL = """
SELECT allergen, count(DISTINCT id) AS products
FROM (SELECT id, trim(a, ' \t\n\r') AS allergen
      FROM (SELECT id, unnest(string_split(allergens, ',')) AS a FROM products
            WHERE allergens IS NOT NULL AND allergens <> '') s) t
WHERE allergen <> ''
GROUP BY allergen
"""


def products_with_allergen(products: DataFrame, term: str) -> DataFrame:
    """Products whose allergen text matches a regular expression, case ignored."""
    return (products.where(F.coalesce(F.col("allergens").rlike("(?i)" + term), F.lit(False)))
            .select("id", "name", "species", "category", "allergens"))


PRODUCTS_WITH_ALLERGEN_SQL = """
SELECT id, name, species, category, allergens FROM products
WHERE regexp_matches(allergens, {term}, 'i')
"""


# Ids are unique, so a line's runs of one day are numbered in buckets of at most this many.
IDS_PER_BUCKET = 1 << 20


def allergen_changeover(batches: DataFrame, products: DataFrame) -> DataFrame:
    """Runs that follow, on the same line, a run carrying allergens absent from them.

    The previous run is found by position: positions come from per-day
    numbering plus day offsets, and the previous run is an equi-join on
    (line, position - 1), so a busy line is not one task.
    """
    p = products.select(F.col("id").alias("product_id"),
                        allergen_set(F.col("allergens")).alias("_set"))
    runs = (batches.where(F.col("line_number").isNotNull() & F.col("production_date").isNotNull())
            .select("id", "line_number", "production_date", "product_id")
            .join(p, "product_id"))
    pos = global_positions(runs, ["line_number"], "production_date", "id", drop_copies=False,
                           bucket=F.struct("production_date", F.floor(F.col("id") / IDS_PER_BUCKET)))
    prev = pos.select("line_number", (F.col("_pos") + 1).alias("_pos"),
                      F.col("id").alias("previous_id"), F.col("_set").alias("_prev_set"))
    carried = F.array_sort(F.array_except(F.col("_prev_set"), F.col("_set")))
    return (pos.join(prev, ["line_number", "_pos"])
            .withColumn("carried_over", carried)
            .where(F.size("carried_over") > 0)
            .select("id", "line_number", "production_date", "previous_id", "carried_over"))


ALLERGEN_CHANGEOVER_SQL = """
WITH p AS (
  SELECT id, list_sort(list_distinct(list_filter(
           list_transform(string_split_regex(coalesce(allergens, ''), '[,;]'),
                          lambda x: lower(trim(x, ' \t\n\r'))), lambda x: x <> ''))) AS s
  FROM products),
r AS (SELECT b.id, b.line_number, b.production_date, p.s,
             lag(b.id) OVER w AS previous_id, lag(p.s) OVER w AS ps
      FROM batches b JOIN p ON p.id = b.product_id
      WHERE b.line_number IS NOT NULL AND b.production_date IS NOT NULL
      WINDOW w AS (PARTITION BY b.line_number ORDER BY b.production_date, b.id)),
c AS (SELECT id, line_number, production_date, previous_id,
             list_sort(list_distinct(list_filter(ps, lambda x: NOT list_contains(s, x)))) AS carried_over
      FROM r WHERE previous_id IS NOT NULL)
SELECT * FROM c WHERE len(carried_over) > 0
"""
