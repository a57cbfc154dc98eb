import hashlib
import re
from collections import defaultdict

from augur.llm.line_dedup import LineRuns, clean_lines, documents_without_repeated_lines, drop_repeated_lines
from augur.tables import load


def brute_force(texts, min_docs=5):
    """Cleaned lines by (id, text), read off the rule line by line."""
    def key(line):
        line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line)

    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_whole_table_matches_brute_force(spark, medium):
    texts = {r.doc_id: r.text for r in load(spark, medium, "documents").collect()}
    found = documents_without_repeated_lines(spark, medium).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == brute_force(texts)
    assert len(found) == len(texts) and any(r.n_dropped for r in found)


def test_odd_lines(spark):
    line = "Öffnungszeiten des Archivs: MO bis FR von neun bis zwölf Uhr"
    kelvin = "K" * 40  # lower-cases to the letter k in Unicode, not in ASCII
    texts = {1: f"{line}\n{line}\nrest", 2: f" {line.replace('MO', 'mo')}\t", 3: f"\x0b{line}\r\nx", 4: line,
             5: f"a\n{line}", 6: None, 7: "", 8: "\n\n", 9: f"{line} ", 10: kelvin, 11: "k" * 40,
             12: "K" * 40, 13: "k" * 40, 14: "k" * 40, 15: "ä" * 39}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, removed string")
    out = clean_lines(docs)
    assert out.columns == ["doc_id", "text", "removed", "lines_before", "lines_dropped"]
    got = {r.doc_id: (r.lines_before, r.lines_dropped, hashlib.sha256(r.text.encode()).hexdigest())
           for r in out.collect()}
    assert got == brute_force(texts)
    assert clean_lines(docs.limit(0)).count() == 0


def test_null_and_repeated_ids(spark, tmp_path):
    line = "The same long sentence stands in every one of these documents."
    docs = spark.createDataFrame([(None, line), (1, line), (1, line), (2, line), (2, line)], "doc_id long, text string")
    runs = LineRuns(spark, str(tmp_path))
    runs.add(docs)
    out = drop_repeated_lines(docs, runs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == [(0, ""), (1, ""), (1, ""), (2, line), (2, line)]


def test_compaction_keeps_the_totals(spark, tmp_path):
    line = "Every batch holds this line, which is longer than forty characters."
    runs = LineRuns(spark, str(tmp_path), fanout=2)
    for n in range(5):
        runs.add(spark.createDataFrame([(n, f"{line}\nonly in number {n}, {'x' * 40}")], "doc_id long, text string"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(r.docs for r in runs.lines().collect()) == [1, 1, 1, 1, 1, 5]


def test_further_columns_may_have_any_name(spark):
    line = "The same long sentence stands in every one of these documents."
    names = ["row", "removed", "digest", "doc", "holder", "_key", "_left", "line", "stays"]
    docs = spark.createDataFrame([(n, f"{line}\n{n}", *names) for n in range(6)], ["doc_id", "text", *names])
    out = clean_lines(docs).collect()
    assert all(list(r[2:-2]) == names for r in out)
    assert sorted(r.text for r in out) == ["0", "1", "2", "3", "4", f"{line}\n5"]


def test_texts_of_many_lines(spark):
    many = [f"line {n} of a very long text, which other documents repeat" for n in range(30_000)]
    docs = spark.createDataFrame([(n, "\n".join(many[:15_000] + [str(n)] * 15_000 + many[15_000:])) for n in range(5)],
                                 "doc_id long, text string")
    out = {r.doc_id: (r.lines_dropped, r.text) for r in clean_lines(docs).collect()}
    assert all(out[n] == (30_000, "\n".join([str(n)] * 15_000)) for n in range(4))
    assert out[4][0] == 0
