"""Procedure search, snippets, question tagging and ERP layout on built inputs."""

import os
import re

from builders import frame, utc
from coldline.operators import erp, retrieval
from coldline.sources import schemas

# Procedure texts and questions below are made up for the test.
DOCS = {
    "cold/chill.md": "# Chilling\nChill fish to 0-1 C. Temperature checks every 2 hours.\n",
    "cold/freezer.txt": "Freezer log.\nTemperature of the freezer: -18 C or colder. Freezers, freezer.",
    "README.md": "# Index of temperature procedures",
    "site/README.md": "temperature temperature",
    "blank.md": "   \n\t",
    "scan.pdf": "temperature",
    "notes/allergen-control.MD": "\n\nAllergen changeover: clean the line between runs.",
    "notes/untitled-note.txt": "#\n###   \n" + "wash hands " * 40,
}
QUESTIONS = [(1, "Show the freezer temperature"), (2, "allergen changeover?"), (3, "   "),
             (4, None), (5, "xyz qq")]


def _search_brute(docs, qs, k=3):
    out = {}
    for qid, text in qs:
        if text is None or not text.strip():
            continue
        terms = [t for t in re.findall(r"\w+", text.lower()) if len(t) > 2]
        scores = []
        for path, body in docs.items():
            low = body.lower()
            s = sum(low.count(t) for t in terms) / max(len(body), 1)
            scores.append((-s, path, s))
        ranked = [x for x in sorted(scores) if x[2] > 0][:k]
        for i, (_, path, s) in enumerate(ranked, 1):
            out[(qid, i)] = (path, round(s, 4))
    return out


def _frames(spark):
    docs = frame(spark, schemas.SOP_DOCUMENTS,
                 [dict(path=p, body=b, modified_at=utc(2025, 1, 1)) for p, b in DOCS.items()])
    qs = frame(spark, schemas.QUESTIONS,
               [dict(question_id=i, question=q, asked_at=utc(2025, 1, 1)) for i, q in QUESTIONS])
    return docs, qs


def test_index_filters_and_titles(spark):
    docs, _ = _frames(spark)
    got = {r.path: r.title for r in retrieval.sop_index(docs).collect()}
    assert got == {"cold/chill.md": "Chilling", "cold/freezer.txt": "Freezer log.",
                   "site/README.md": "temperature temperature",
                   "notes/allergen-control.MD": "Allergen changeover: clean the line between runs.",
                   "notes/untitled-note.txt": "Untitled Note"}


def test_search_equals_brute_force(spark):
    docs, qs = _frames(spark)
    indexed = {p: b for p, b in DOCS.items()
               if re.search(r"\.(md|txt)$", p.lower()) and b.strip()
               and not ("/" not in p and p.lower() == "readme.md")}
    want = _search_brute(indexed, QUESTIONS)
    got = {(r.question_id, r.rank): (r.path, r.score)
           for r in retrieval.sop_naive_search(docs, qs).collect()}
    assert got == want


def test_snippet_centres_on_first_term(spark):
    docs, qs = _frames(spark)
    hits = retrieval.sop_naive_search(docs, qs)
    snips = {(r.question_id, r.path): r.snippet
             for r in retrieval.sop_snippets(docs, qs, hits).collect()}
    assert snips[(1, "cold/freezer.txt")].startswith("Freezer log. Temperature")
    assert snips[(2, "notes/allergen-control.MD")] == "Allergen changeover: clean the line between runs."


def test_erp_layout_of_a_report_export(spark):
    # A made-up report export in Latin-1 with CR-LF endings and quoted cells.
    text = ("Production Report;;;\r\nGenerated: 03/02/2025;;;\r\n\r\n"
            "Lot;Input KG;Yield;Line\r\nF5001A;\"1;5\";90;1\r\n;;;\r\nD5002B;n/a;88;2\r\n"
            "Grand Total;;;\r\nPage 1 of 1;;;\r\n")
    files = frame(spark, schemas.ERP_EXPORTS, [
        dict(path="a.csv", content=bytearray(text.encode("latin-1") + "Caf\xe9".encode("latin-1")),
             length=1, modified_at=utc(2025, 1, 1)),
        dict(path="b.csv", content=bytearray(b"x|y\nz"), length=1, modified_at=utc(2025, 1, 1)),
        dict(path="c.csv", content=bytearray(b""), length=0, modified_at=utc(2025, 1, 1))])
    fmt = {r.path: (r.encoding, r.separator, r.lines) for r in erp.erp_file_format(files).collect()}
    assert fmt == {"a.csv": ("latin-1", ";", 10), "b.csv": ("utf-8", "|", 2),
                   "c.csv": ("utf-8", None, 0)}
    meta = {r.path: r for r in erp.erp_report_metadata(files).collect()}
    assert meta["a.csv"].report_title == "Production Report"
    assert meta["a.csv"].report_date == "03/02/2025" and meta["a.csv"].generated == "03/02/2025"
    lay = {r.path: (r.header_row, r.footer_row, r.data_rows)
           for r in erp.erp_report_layout(files).collect()}
    assert lay["a.csv"] == (2, 7, 3)
    assert lay["b.csv"] == (None, None, 1)


def test_erp_values_map_headers_and_clean_cells(spark):
    # A made-up production export: aliased headers, day-first dates, bad numbers.
    text = ("Production Report,,,\nGenerated: 03/02/2025,,,\n\n"
            "Lot,Packed,Raw Weight,Production Line,Mystery\n"
            "F5001A,03/02/25,n/a,2,x\nd5002b,2025-02-04,\"1,250.5\",1,\n,,,,\nGrand Total,,,,\n")
    files = frame(spark, schemas.ERP_EXPORTS, [
        dict(path="exports/site-01/production/p.csv", content=bytearray(text.encode()),
             length=1, modified_at=utc(2025, 1, 1))])
    got = {(r.row, r.column): (r.mapped, r.value)
           for r in erp.erp_normalised_values(files).collect()}
    assert got[(0, "batch_code")] == (True, "F5001A")
    assert got[(0, "pack_date")] == (True, "2025-02-03")
    assert got[(1, "pack_date")] == (True, "2025-02-04")
    assert got[(0, "raw_input_kg")] == (True, None)
    assert got[(1, "raw_input_kg")] == (True, None)
    assert got[(0, "line_number")] == (True, "2")
    # Half of the unmapped text column is blank, so it reads as merged cells.
    assert got[(0, "mystery")] == (False, "x") and got[(1, "mystery")] == (False, "x")
    assert {row for row, _ in got} == {0, 1}


def test_erp_merged_group_cells_are_filled(spark):
    # A made-up export where the shift cell is merged over the rows of its group.
    lines = ["Batch,Shift,Input KG,Output,Date"] + [
        f"F50{i:02d}A,{'Day' if i % 4 == 0 else ''},{100 + i},90,0{1 + i % 9}/02/2025" for i in range(12)]
    files = frame(spark, schemas.ERP_EXPORTS, [
        dict(path="exports/site-01/production/q.csv", content=bytearray("\n".join(lines).encode()),
             length=1, modified_at=utc(2025, 1, 1))])
    vals = erp.erp_normalised_values(files)
    shift = {r.row: r.value for r in vals.where("column = 'shift'").collect()}
    assert all(v == "Day" for v in shift.values()) and len(shift) == 12
    req = erp.erp_required_columns(files).first()
    assert req.missing == [] and req.valid


def test_document_folder_feeds_the_index(spark, scratch):
    import os
    from coldline.sources.files import read_document_folder
    for rel, body in [("README.md", "# top"), ("a/chill.md", "# Chill\nbody"), ("a/b/x.txt", " "),
                      ("a/scan.pdf", "pdf")]:
        os.makedirs(os.path.join(scratch, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(scratch, rel), "w") as fh:
            fh.write(body)
    docs = read_document_folder(spark, scratch)
    assert sorted(r.path for r in docs.collect()) == ["README.md", "a/b/x.txt", "a/chill.md", "a/scan.pdf"]
    assert [r.path for r in retrieval.sop_index(docs).collect()] == ["a/chill.md"]


def test_upload_csv_gate_and_names(spark, scratch):
    import os
    import pytest
    from coldline.sources.files import read_upload_csv
    path = os.path.join(scratch, "up.csv")
    with open(path, "w") as fh:
        fh.write("Batch Code,Raw-Input KG\nF5001A,10\n")
    df = read_upload_csv(spark, path)
    assert df.columns == ["batch_code", "raw_input_kg"] and df.count() == 1
    with pytest.raises(ValueError):
        read_upload_csv(spark, os.path.join(scratch, "up.xlsx"))


def test_tfidf_search_equals_direct_computation(spark):
    import math
    from pyspark.ml.feature import StopWordsRemover
    docs, qs = _frames(spark)
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    indexed = {p: b for p, b in DOCS.items()
               if re.search(r"\.(md|txt)$", p.lower()) and b.strip()
               and not ("/" not in p and p.lower() == "readme.md")}

    def grams(text):
        toks = [t for t in re.findall(r"\b\w\w+\b", text.lower()) if t not in stop]
        out = {}
        for g in toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]:
            out[g] = out.get(g, 0) + 1
        return out

    tfs = {p: grams(b) for p, b in indexed.items()}
    n = len(tfs)
    df = {}
    for t in tfs.values():
        for g in t:
            df[g] = df.get(g, 0) + 1
    idf = {g: math.log((1 + n) / (1 + d)) + 1 for g, d in df.items() if d <= 0.95 * n}

    def unit(tf):
        w = {g: c * idf[g] for g, c in tf.items() if g in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        return {g: v / norm for g, v in w.items()} if norm else {}

    dv = {p: unit(t) for p, t in tfs.items()}
    want = {}
    for qid, text in QUESTIONS:
        if text is None or not text.strip():
            continue
        qv = unit(grams(text))
        scores = sorted((-sum(w * dv[p].get(g, 0.0) for g, w in qv.items()), p) for p in dv)
        ranked = [(p, -s) for s, p in scores if -s > 0][:3]
        for i, (p, s) in enumerate(ranked, 1):
            want[(qid, i)] = (p, round(s, 4))
    got = {(r.question_id, r.rank): (r.path, r.score)
           for r in retrieval.sop_tfidf_search(docs, qs).collect()}
    assert got == want


def _exports(spark, files):
    return frame(spark, schemas.ERP_EXPORTS, [
        dict(path=p, content=bytearray(t.encode()), length=len(t), modified_at=utc(2025, 1, 1)) for p, t in files])


def test_every_export_is_checked_and_its_headers_reported(spark):
    # Made-up exports: a repeated alias, an empty unnamed column, a file without rows.
    files = _exports(spark, [("x/production/a.csv", "Lot,Batch,,Mystery\nF5001A,F5001B,,x\nF5002A,F5002B,,y\n"),
                             ("x/production/none.csv", "")])
    outcomes = {(r.position, r.header, r.column, r.outcome) for r in erp.erp_header_mapping(files).collect()}
    assert outcomes == {(0, "Lot", "batch_code", "mapped"), (1, "Batch", None, "unmapped"),
                        (2, "", None, "dropped"), (3, "Mystery", None, "unmapped")}
    required = {r.path: (len(r.missing), r.valid) for r in erp.erp_required_columns(files).collect()}
    assert required == {"x/production/a.csv": (3, False), "x/production/none.csv": (4, False)}
    assert {r.column for r in erp.erp_normalised_values(files).collect()} == {"batch_code", "batch", "mystery"}


def test_upload_feedback_messages(spark):
    # Made-up uploads, one for each message.
    head = "Location,Temperature,Recorded At\n"
    files = _exports(spark, [("s/temperature/a.csv", head + "A,1.5,x\nB,,x\nC,warm,x\n"),
                             ("s/temperature/b.csv", head + "A,-1,x\n"),
                             ("s/temperature/c.csv", "Location,Temp\nA,1\n"),
                             ("s/raw_material/D.TXT", "a,b\n1,2\n"), ("s/other/e.csv", "a,b\n")])
    got = {r.path: (r.ok, r.records, r.non_numeric, r.message) for r in erp.upload_feedback(files).collect()}
    assert got == {
        "s/temperature/a.csv": (True, 3, 2, "Warning: 2 rows have non-numeric temperatures (will be skipped)"),
        "s/temperature/b.csv": (True, 1, 0, "Valid: 1 temperature records found"),
        "s/temperature/c.csv": (False, 1, None, "Missing columns: temperature, recorded_at. "
                                                "Required: location, temperature, recorded_at"),
        "s/raw_material/D.TXT": (False, 1, None, "Unsupported file type: d.txt. Use .csv, .xlsx, or .xls")}


def test_search_over_many_texts_equals_brute_force(spark):
    import random
    rnd = random.Random(4)
    words = ["chill", "chiller", "chillers", "log", "logs", "temperature", "of", "fish", "line", "lines", "clean"]
    texts = {f"p/{i:03d}.md": " ".join(rnd.choices(words, k=rnd.randint(1, 60))) for i in range(80)}
    asked = [(i, " ".join(rnd.choices(words, k=rnd.randint(1, 5)))) for i in range(40)]
    docs = frame(spark, schemas.SOP_DOCUMENTS, [dict(path=p, body=b, modified_at=utc(2025, 1, 1))
                                                for p, b in texts.items()])
    qs = frame(spark, schemas.QUESTIONS, [dict(question_id=i, question=q, asked_at=utc(2025, 1, 1))
                                          for i, q in asked])
    got = {(r.question_id, r.rank): (r.path, r.score) for r in retrieval.sop_naive_search(docs, qs).collect()}
    assert got == _search_brute(texts, asked)


def _long_questions(spark, monkeypatch):
    """Made-up texts and questions that share most words, with blocks so small that there are many."""
    import random
    monkeypatch.setattr(retrieval, "BLOCK_TERMS", 200)
    rnd = random.Random(7)
    words = [f"{a}{b}" for a in ("chill", "clean", "label", "probe") for b in ("", "er", "ing", "s", "ed")]
    texts = {f"p/{i:03d}.md": " ".join(rnd.choices(words, k=rnd.randint(20, 90))) for i in range(60)}
    texts |= {f"copy/{p[2:]}": t for p, t in list(texts.items())[:20]}
    asked = [(i, " ".join(rnd.choices(words, k=60))) for i in range(30)]
    docs = frame(spark, schemas.SOP_DOCUMENTS, [dict(path=p, body=b, modified_at=utc(2025, 1, 1))
                                                for p, b in texts.items()])
    qs = frame(spark, schemas.QUESTIONS, [dict(question_id=i, question=q, asked_at=utc(2025, 1, 1))
                                          for i, q in asked])
    return texts, asked, docs, qs


def test_long_questions_are_compared_in_blocks_not_pair_by_pair(spark, monkeypatch):
    texts, asked, docs, qs = _long_questions(spark, monkeypatch)
    left = []
    best = retrieval._best_of_block
    monkeypatch.setattr(retrieval, "_best_of_block", lambda top_k, decimals: left.append(top_k) or best(top_k, decimals))
    got = {(r.question_id, r.rank): (r.path, r.score) for r in retrieval.sop_naive_search(docs, qs).collect()}
    assert got == _search_brute(texts, asked) and left == [3]


def test_snippets_of_long_questions(spark, monkeypatch):
    texts, asked, docs, qs = _long_questions(spark, monkeypatch)
    assert retrieval.BLOCK_TERMS < sum(len(set(t.split())) for t in texts.values())
    got = {(r.question_id, r.rank): r.snippet
           for r in retrieval.sop_snippets(docs, qs, retrieval.sop_naive_search(docs, qs)).collect()}
    want = {}
    for key, (path, _) in _search_brute(texts, asked).items():
        first = next(t for t in asked[key[0]][1].split() if t in texts[path])
        start = max(texts[path].index(first) - 160, 0)
        want[key] = texts[path][start:start + 320].strip() + ("..." if len(texts[path]) > start + 320 else "")
    assert got == want


def _shuffle_files(spark):
    """The session's shuffle files and their sizes."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = [f for f in disk.getAllFiles().mkString("\n").split("\n") if f.endswith(".data")]
    return {f: os.path.getsize(f) for f in files if os.path.exists(f)}


def test_snippets_leave_texts_without_hits_where_they_are(spark):
    # Made-up texts that do not compress. One of 200 is hit.
    docs = frame(spark, schemas.SOP_DOCUMENTS, [
        dict(path=f"p/{i:03d}.md", body=f"freezer{i} " + os.urandom(5_000).hex(), modified_at=utc(2025, 1, 1))
        for i in range(200)])
    qs = frame(spark, schemas.QUESTIONS, [dict(question_id=1, question="freezer7", asked_at=utc(2025, 1, 1))])
    hits = spark.createDataFrame([(1, 1, "p/007.md")], "question_id long, rank int, path string")
    before = _shuffle_files(spark)
    rows = retrieval.sop_snippets(docs, qs, hits).collect()
    written = sum(size for f, size in _shuffle_files(spark).items() if f not in before)
    assert [r.path for r in rows] == ["p/007.md"] and rows[0].snippet.startswith("freezer7 ")
    assert written < 200_000


def test_questions_of_one_text_get_the_same_snippets(spark, monkeypatch):
    docs, qs = _frames(spark)
    again = qs.withColumn("question_id", qs.question_id + 10)
    want = {(r.question_id + more, r.rank, r.path, r.snippet) for more in (0, 10)
            for r in retrieval.sop_snippets(docs, qs, retrieval.sop_naive_search(docs, qs)).collect()}
    # With a single hash value no text is left out early, which must not change a snippet.
    monkeypatch.setattr(retrieval, "PATH_HASHES", 1)
    got = [tuple(r) for r in retrieval.sop_search_snippets(docs, qs.unionByName(again)).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_tfidf_search_is_the_same_in_one_block_and_in_many(spark, monkeypatch):
    _, _, docs, qs = _long_questions(spark, monkeypatch)
    many = {(r.question_id, r.rank): (r.path, r.score) for r in retrieval.sop_tfidf_search(docs, qs).collect()}
    monkeypatch.setattr(retrieval, "BLOCK_TERMS", 10**9)
    one = {(r.question_id, r.rank): (r.path, r.score) for r in retrieval.sop_tfidf_search(docs, qs).collect()}
    assert many == one and len(one) == 90
