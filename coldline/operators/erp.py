"""ERP report exports: encoding and separator detection, report layout, metadata.

Exports arrive as whole files (one row per file with its bytes). Everything
here is array arithmetic inside a file's row: no shuffle, and a file is
handled by the task that read it, like any file-based reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldline.functions.codes import strip_ws

# Field separators tried in order of preference.
SEPARATORS = [",", ";", "\t", "|"]
HEADER_SCAN_ROWS, METADATA_ROWS, FOOTER_SCAN_ROWS = 10, 8, 5
MIN_REPORT_ROWS, MIN_HEADER_CELLS, MAX_HEADER_CELL_CHARS = 5, 3, 30
HEADER_STOP_WORDS = ["report", "generated", "printed", "page 1"]
FOOTER_WORDS = ["total", "page ", "end of report"]
DATE_PATTERN = r"([0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{2,4})"
STAMP_PATTERN = r"(?i)(?:generated|printed|run):?\s*(.*)"
MIN_TITLE_CHARS = 5


def decoded_text(content: Column) -> tuple[Column, Column]:
    """(encoding, text): UTF-8 when the bytes are valid UTF-8, else Latin-1."""
    valid = F.is_valid_utf8(content.cast("string"))
    encoding = F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1"))
    text = F.when(valid, content.cast("string")).otherwise(F.decode(content, "ISO-8859-1"))
    return encoding, text


def text_lines(text: Column) -> Column:
    """Lines ending at LF (optional CR before it); a trailing terminator adds no line."""
    parts = F.split(text, "\r?\n", -1)
    return (F.when(text == "", F.array().cast("array<string>"))
            .when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def separator(first_line: Column) -> Column:
    out = F.lit(None).cast("string")
    for sep in reversed(SEPARATORS):
        out = F.when(first_line.contains(sep), F.lit(sep)).otherwise(out)
    return out


def _split_cells(row: Column, sep: Column) -> Column:
    """Cells of one row; separators inside double quotes do not split."""
    pattern = F.concat(F.lit("\\Q"), sep, F.lit("\\E(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)"))
    cells = F.when(sep.isNull(), F.array(row)).otherwise(F.split(row, pattern, -1))
    return F.transform(cells, lambda c: F.regexp_replace(
        F.regexp_replace(c, r'^"(.*)"$', "$1"), '""', '"'))


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows behind a generator.

    Without it Spark would move a column's expression into the lambdas that use it, and
    split a whole file again for each of its rows.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def file_rows(exports: DataFrame) -> DataFrame:
    """Per file: encoding, separator, line count and the non-empty rows as cells."""
    encoding, text = decoded_text(F.col("content"))
    base = exports.select("path", encoding.alias("encoding"), text_lines(text).alias("_lines"))
    sep = separator(F.get(F.col("_lines"), 0))
    rows = F.filter(F.col("_lines"), lambda l: l != "")
    return computed_once(base.select(
        "path", "encoding", sep.alias("separator"), F.size("_lines").cast("long").alias("lines"),
        F.transform(rows, lambda r: _split_cells(r, sep)).alias("cells")))


def _row_text(cells: Column) -> Column:
    return F.array_join(F.filter(cells, lambda c: c != ""), " ")


def erp_file_format(exports: DataFrame) -> DataFrame:
    """Encoding, separator and line count of every export file."""
    encoding, text = decoded_text(F.col("content"))
    lines = text_lines(text)
    return exports.select("path", encoding.alias("encoding"),
                          separator(F.get(lines, 0)).alias("separator"),
                          F.size(lines).cast("long").alias("lines"))


def erp_report_metadata(exports: DataFrame) -> DataFrame:
    """Title, report date and generation stamp from the top rows of each export."""
    rows = file_rows(exports)
    top = F.transform(F.slice(F.col("cells"), 1, METADATA_ROWS), _row_text)
    title = strip_ws(F.get(top, 0))
    dated = F.filter(top, lambda t: t.rlike(DATE_PATTERN))
    stamped = F.filter(top, lambda t: t.rlike(STAMP_PATTERN))
    return rows.select(
        "path",
        F.when(F.length(title) > MIN_TITLE_CHARS, title).alias("report_title"),
        F.when(F.size(dated) > 0, F.regexp_extract(F.get(dated, 0), DATE_PATTERN, 1)).alias("report_date"),
        F.when(F.size(stamped) > 0,
               strip_ws(F.regexp_extract(F.element_at(stamped, -1), STAMP_PATTERN, 1)))
        .alias("generated"))


def _has_any(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def _indexes(count: Column) -> Column:
    """0..count-1, empty when count is 0."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>"))


def located_rows(exports: DataFrame) -> DataFrame:
    """The rows of each export with its header row, footer cut and the indexes of its data rows."""
    rows = file_rows(exports)
    cells = F.col("cells")
    n = F.size(cells)

    def row_cells(i: Column) -> Column:
        return F.element_at(cells, i + 1)

    def text_at(i: Column) -> Column:
        return F.lower(_row_text(row_cells(i)))

    def filled(i: Column) -> Column:
        return F.size(F.filter(row_cells(i), lambda c: c != "")) > 0

    def header_like(i: Column) -> Column:
        short = F.size(F.filter(row_cells(i),
                                lambda c: (F.length(c) > 0) & (F.length(c) < MAX_HEADER_CELL_CHARS)))
        return ~_has_any(text_at(i), HEADER_STOP_WORDS) & (short >= MIN_HEADER_CELLS)

    candidates = F.filter(_indexes(F.least(n, F.lit(HEADER_SCAN_ROWS))), header_like)
    header = F.when((n >= MIN_REPORT_ROWS) & (F.size(candidates) > 0), F.get(candidates, 0))
    non_empty = F.filter(_indexes(n), filled)
    tail = F.when(F.size(non_empty) <= FOOTER_SCAN_ROWS, non_empty).otherwise(
        F.slice(non_empty, -FOOTER_SCAN_ROWS, FOOTER_SCAN_ROWS))
    footer = F.array_max(F.filter(tail, lambda i: _has_any(text_at(i), FOOTER_WORDS)))
    marked = rows.select("path", "cells", header.alias("header_row"), footer.alias("footer_row"),
                         non_empty.alias("_filled"))
    first_data = F.coalesce(F.col("header_row"), F.lit(0))
    data = F.filter(F.col("_filled"), lambda i: (i > first_data) & (
        F.col("footer_row").isNull() | (i < F.col("footer_row"))))
    return computed_once(marked.select("path", "cells", F.col("header_row").cast("int"),
                                       F.col("footer_row").cast("int"), data.alias("data")))


def erp_report_layout(exports: DataFrame) -> DataFrame:
    """Header row, footer cut and number of data rows of each export (rows 0-based)."""
    return located_rows(exports).select("path", "header_row", "footer_row",
                                        F.size("data").cast("long").alias("data_rows"))


# Header aliases of ERP exports per data kind: (normalised header, canonical column),
# in the order they are tried for partial matches.
COLUMN_ALIASES: dict[str, list[tuple[str, str]]] = {
    "raw_materials": [
        ("batch", "batch_code"), ("batch_code", "batch_code"), ("batch code", "batch_code"),
        ("lot", "batch_code"), ("lot_code", "batch_code"), ("lot number", "batch_code"),
        ("intake_batch", "batch_code"), ("supplier", "supplier"), ("supplier_name", "supplier"),
        ("vendor", "supplier"), ("quantity", "quantity_kg"), ("qty", "quantity_kg"),
        ("weight", "quantity_kg"), ("net_weight", "quantity_kg"), ("quantity_kg", "quantity_kg"),
        ("received", "received_date"), ("received_date", "received_date"),
        ("intake_date", "received_date"), ("delivery_date", "received_date"),
        ("date", "received_date"), ("expiry", "expiry_date"), ("expiry_date", "expiry_date"),
        ("use_by", "expiry_date"), ("use_by_date", "expiry_date"), ("best_before", "expiry_date"),
        ("temp", "temperature_on_arrival"), ("temperature", "temperature_on_arrival"),
        ("arrival_temp", "temperature_on_arrival"), ("intake_temp", "temperature_on_arrival"),
        ("product", "product_name"), ("product_name", "product_name"), ("item", "product_name"),
        ("description", "product_name"), ("item_description", "product_name"),
    ],
    "production": [
        ("batch", "batch_code"), ("batch_code", "batch_code"), ("production_batch", "batch_code"),
        ("lot", "batch_code"), ("date", "date"), ("production_date", "date"),
        ("pack_date", "pack_date"), ("packed", "pack_date"), ("use_by", "use_by_date"),
        ("use_by_date", "use_by_date"), ("expiry", "use_by_date"), ("best_before", "use_by_date"),
        ("input", "raw_input_kg"), ("raw_input", "raw_input_kg"), ("input_kg", "raw_input_kg"),
        ("raw_weight", "raw_input_kg"), ("output", "finished_output_kg"),
        ("finished_output", "finished_output_kg"), ("output_kg", "finished_output_kg"),
        ("net_weight", "finished_output_kg"), ("packed_weight", "finished_output_kg"),
        ("waste", "waste_kg"), ("waste_kg", "waste_kg"), ("giveaway", "waste_kg"),
        ("yield", "yield_pct"), ("yield_pct", "yield_pct"), ("yield_%", "yield_pct"),
        ("line", "line_number"), ("line_number", "line_number"),
        ("production_line", "line_number"), ("shift", "shift"), ("operator", "operator"),
        ("operative", "operator"), ("team_leader", "operator"), ("product", "product_name"),
        ("product_name", "product_name"), ("item", "product_name"),
        ("description", "product_name"), ("rm_batch", "raw_material_batch"),
        ("raw_material_batch", "raw_material_batch"), ("intake_batch", "raw_material_batch"),
        ("source_batch", "raw_material_batch"),
    ],
    "temperature": [
        ("location", "location"), ("zone", "location"), ("area", "location"),
        ("room", "location"), ("storage", "location"), ("temperature", "temperature"),
        ("temp", "temperature"), ("reading", "temperature"), ("value", "temperature"),
        ("recorded_at", "recorded_at"), ("timestamp", "recorded_at"),
        ("date_time", "recorded_at"), ("datetime", "recorded_at"), ("time", "recorded_at"),
        ("date", "recorded_at"), ("recorded_by", "recorded_by"), ("operator", "recorded_by"),
        ("checked_by", "recorded_by"), ("user", "recorded_by"),
    ],
}
# Export folders and the data kind they hold.
FOLDER_KINDS = {"raw_material": "raw_materials", "production": "production",
                "temperature": "temperature"}
NUMERIC_COLUMNS = ["temperature", "quantity_kg", "raw_input_kg", "finished_output_kg", "waste_kg"]
# Date layouts accepted in exports, tried in order (ISO first, then day-first).
DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "dd/MM/yy", "dd-MM-yy", "dd.MM.yyyy"]
TIMESTAMP_FORMATS = [date + time for date in DATE_FORMATS
                     for time in (" HH:mm:ss", "'T'HH:mm:ss", " HH:mm")]


def normalise_header(c: Column) -> Column:
    """Trim, lower-case, and turn spaces and hyphens into underscores."""
    return F.regexp_replace(F.lower(strip_ws(c)), "[ -]", "_")


def _kind(path: Column) -> Column:
    out = F.lit(None).cast("string")
    for folder, kind in FOLDER_KINDS.items():
        out = F.when(path.contains(f"/{folder}/"), F.lit(kind)).otherwise(out)
    return out


def _alias_pairs(kind: Column) -> Column:
    out = F.array().cast("array<struct<k:string,t:string>>")
    for name, pairs in COLUMN_ALIASES.items():
        lit = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(t).alias("t")) for k, t in pairs])
        out = F.when(kind == name, lit).otherwise(out)
    return out


def map_headers(names: Column, pairs: Column) -> Column:
    """Canonical column per header: exact alias first, else the first alias
    contained in the header (or containing it) whose column is not yet taken.
    Blank headers and repeats of an exact alias map to nothing."""
    def step(acc, name):
        exact = F.get(F.filter(pairs, lambda p: p["k"] == name), 0)["t"]
        partial = F.get(F.filter(pairs, lambda p: (name.contains(p["k"]) | p["k"].contains(name))
                                 & ~F.array_contains(acc, p["t"])), 0)["t"]
        exact = F.when(F.array_contains(acc, exact), F.lit("")).otherwise(exact)
        target = F.when(F.length(name) > 0, F.coalesce(exact, partial))
        return F.concat(acc, F.array(F.coalesce(target, F.lit(""))))
    mapped = F.aggregate(names, F.array().cast("array<string>"), step)
    return mapped


def parse_date_text(c: Column) -> Column:
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in DATE_FORMATS]).cast("date")


def parse_timestamp_text(c: Column) -> Column:
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in TIMESTAMP_FORMATS + DATE_FORMATS])


def with_headers(exports: DataFrame, kind: Column | None = None) -> DataFrame:
    """Add to :func:`located_rows` the data kind, the headers, and what became of each.

    The kind follows from the path unless a column for it is given. ``names`` are the normalised headers and ``targets`` their canonical columns (empty if
    none). ``dropped`` marks columns that have neither a header nor a value.
    """
    def has_value(i: Column) -> Column:
        return F.exists("data", lambda row: F.get(F.get(F.col("cells"), row), i) != "")

    named = (located_rows(exports).withColumn("kind", _kind(F.col("path")) if kind is None else kind)
            .withColumn("headers", F.get(F.col("cells"), F.coalesce("header_row", F.lit(0))))
            .withColumn("names", F.transform("headers", normalise_header))
            .withColumn("aliases", _alias_pairs(F.col("kind"))))
    return computed_once(
        computed_once(named).withColumn("targets", map_headers(F.col("names"), F.col("aliases"))).drop("aliases")
        .withColumn("dropped", F.transform("names", lambda name, i: (name == "") & ~F.coalesce(
            has_value(i), F.lit(False)))))


def erp_header_mapping(exports: DataFrame) -> DataFrame:
    """What became of every column of every export, for whoever maintains the aliases.

    One row per (path, position): the header as written, its canonical ``column`` if it has
    one, and ``outcome``: 'mapped', 'unmapped', or 'dropped' for a column with neither a
    header nor a value. Files without any row have none.
    """
    column = F.nullif(F.col("h.targets"), F.lit(""))
    return (with_headers(exports)
            .select("path", "kind", F.posexplode(F.arrays_zip("headers", "targets", "dropped")).alias("position", "h"))
            .select("path", "kind", "position", F.col("h.headers").alias("header"), column.alias("column"),
                    F.when(F.col("h.dropped"), "dropped").when(column.isNull(), "unmapped")
                    .otherwise("mapped").alias("outcome")))


def erp_normalised_values(exports: DataFrame) -> DataFrame:
    """Every data cell of every export in long form, under its canonical column.

    One row per (path, row, column): the row index counts data rows of the
    file from 0; ``column`` is the canonical name (or the normalised header
    when no alias applies, with ``mapped`` false); ``value`` is the cleaned text
    (ISO dates from ISO or day-first input, numbers parsed, else NULL).
    """
    per_file = with_headers(exports).select(
        "path", "kind", F.col("names").alias("_names"), F.col("targets").alias("_targets"), "dropped",
        F.transform("data", lambda i: F.get(F.col("cells"), i)).alias("_rows"))
    exploded = per_file.select("path", "kind", "_names", "_targets", "dropped",
                               F.posexplode("_rows").alias("row", "_cells"))
    values = exploded.select(
        "path", "kind", F.col("row").cast("long"),
        F.posexplode(F.arrays_zip(F.col("_names").alias("h"), F.col("_targets").alias("t"), "dropped"))
        .alias("_i", "_ht"), "_cells").where(~F.col("_ht.dropped"))
    raw = F.nullif(F.get(F.col("_cells"), F.col("_i")), F.lit(""))
    column = F.when(F.col("_ht.t") != "", F.col("_ht.t")).otherwise(F.col("_ht.h"))
    out = values.select("path", "kind", "row", column.alias("column"),
                        (F.col("_ht.t") != "").alias("mapped"), strip_ws(raw).alias("_raw"))
    is_date = F.col("column").contains("date") & F.col("mapped")
    cleaned = (F.when(F.col("column") == "recorded_at",
                      F.date_format(parse_timestamp_text(F.col("_raw")), "yyyy-MM-dd HH:mm:ss"))
               .when(is_date, parse_date_text(F.col("_raw")).cast("string"))
               .when(F.col("column").isin(NUMERIC_COLUMNS),
                     F.col("_raw").try_cast("double").cast("string"))
               .otherwise(F.col("_raw")))
    return fill_merged_cells(out).select("path", "kind", "row", "column", "mapped",
                                         cleaned.alias("value"))


# Share of non-empty cells between which a text column is read as merged groups.
MERGED_FILL_RANGE = (0.1, 0.6)


def fill_merged_cells(cells: DataFrame) -> DataFrame:
    """Fill blanks left by merged group cells: in a text column whose share of
    non-empty cells lies strictly inside :data:`MERGED_FILL_RANGE`, a blank
    takes the last value above it. The window is one column of one file."""
    per_col = Window.partitionBy("path", "column")
    share = F.count("_raw").over(per_col) / F.count(F.lit(1)).over(per_col)
    numeric = F.count("_raw").over(per_col) == F.count(F.col("_raw").try_cast("double")).over(per_col)
    lo, hi = MERGED_FILL_RANGE
    above = F.last("_raw", ignorenulls=True).over(
        per_col.orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fill = (share > lo) & (share < hi) & ~numeric
    return cells.withColumn("_raw", F.when(fill, above).otherwise(F.col("_raw")))


# Canonical columns an export of each kind must provide.
REQUIRED_COLUMNS = {
    "temperature": ["location", "temperature", "recorded_at"],
    "production": ["batch_code", "date", "raw_input_kg", "finished_output_kg"],
    "raw_materials": ["batch_code", "supplier", "quantity_kg", "received_date"],
}


def erp_required_columns(exports: DataFrame) -> DataFrame:
    """Per export file: required canonical columns missing after header mapping.

    Every file is listed, also one without a header or data; only headers are read.
    Files outside the known folders have no required columns, and NULL in both results.
    """
    required = F.lit(None).cast("array<string>")
    for kind, cols in REQUIRED_COLUMNS.items():
        required = F.when(F.col("kind") == kind, F.array(*[F.lit(c) for c in cols])).otherwise(required)
    have = F.coalesce("targets", F.array().cast("array<string>"))
    return with_headers(exports).select("path", "kind", F.array_sort(F.array_except(required, have))
                          .alias("missing")).withColumn("valid", F.size("missing") == 0)


# Uploads are judged by these folders, under their own column names.
UPLOAD_COLUMNS = {"temperature": REQUIRED_COLUMNS["temperature"],
                  "production": REQUIRED_COLUMNS["production"],
                  "raw_material": REQUIRED_COLUMNS["raw_materials"]}
UPLOAD_SUFFIX = r"\.(csv|xlsx|xls)\z"
DECIMAL_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def upload_feedback(exports: DataFrame) -> DataFrame:
    """Tells the sender of each upload whether its columns suffice, and how many temperatures are no numbers.

    Uploads must use the plain column names; aliases are not applied here. Files in other
    folders are left out. ``non_numeric`` is NULL but for temperature files that pass.
    """
    parts = F.split("path", "/")
    kind, name = F.get(parts, F.size(parts) - 2), F.lower(F.element_at(parts, -1))
    needed = F.element_at(F.create_map(*[x for k, columns in UPLOAD_COLUMNS.items() for x in (
        F.lit(k), F.array(*map(F.lit, columns)))]), F.col("kind"))
    headers = F.get(F.col("cells"), F.coalesce("header_row", F.lit(0)))
    names = F.coalesce(F.transform(headers, lambda h: F.replace(F.lower(strip_ws(h)), F.lit(" "), F.lit("_"))),
                       F.array().cast("array<string>"))
    at = (F.array_position("names", "temperature") - 1).cast("int")
    wrong = F.filter("data", lambda row: ~F.coalesce(
        F.get(F.get(F.col("cells"), row), at).rlike(DECIMAL_NUMBER), F.lit(False)))
    judged = (located_rows(exports).withColumns({"kind": kind, "file": name, "names": names})
              .where(F.col("kind").isin(*UPLOAD_COLUMNS))
              .withColumn("missing", F.array_except(needed, F.col("names")))
              .withColumn("ok", F.col("file").rlike(UPLOAD_SUFFIX) & (F.size("missing") == 0))
              .withColumn("records", F.size("data").cast("long"))
              .withColumn("non_numeric", F.when(F.col("ok") & (F.col("kind") == "temperature"),
                                                F.size(wrong).cast("long"))))
    required = F.when(F.col("kind") == "temperature", ". Required: " + ", ".join(
        UPLOAD_COLUMNS["temperature"])).otherwise("")
    message = (F.when(~F.col("file").rlike(UPLOAD_SUFFIX), F.concat(
        F.lit("Unsupported file type: "), "file", F.lit(". Use .csv, .xlsx, or .xls")))
        .when(F.size("missing") > 0, F.concat(F.lit("Missing columns: "), F.array_join("missing", ", "), required))
        .when(F.col("non_numeric") > 0, F.concat(F.lit("Warning: "), F.col("non_numeric").cast("string"), F.lit(
            " rows have non-numeric temperatures (will be skipped)")))
        .otherwise(F.concat(F.lit("Valid: "), F.col("records").cast("string"), F.lit(" "),
                            F.replace("kind", F.lit("_"), F.lit(" ")), F.lit(" records found"))))
    return judged.select("path", "kind", "ok", "records", "non_numeric", message.alias("message"))
