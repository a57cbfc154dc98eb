import hashlib
import re

from augur.llm.secret_scan import RULES, Rule, document_secrets, scan_versions
from augur.tables import load

#: The three base kinds, stated without prefilters or length tricks.
PLAIN = (
    ("assign", re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                          r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)


def brute_force(text):
    spans = sorted((m.start(), n, m.end()) for n, (_, p, group, least) in enumerate(PLAIN)
                   for m in p.finditer(text or "") if len(m[group]) >= least)
    return ",".join(f"{PLAIN[n][0]}:{start}:{end}" for start, n, end in spans)


def base_of(spans):
    return ",".join(s for s in spans.split(",") if s.split(":")[0] in ("assign", "access", "hex"))


def test_whole_table_matches_brute_force(spark, medium):
    texts = {r.doc_id: r.text for r in load(spark, medium, "documents").collect()}
    found = document_secrets(spark, medium).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = brute_force(texts[r.doc_id])
        assert base_of(r.spans) == expected
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len([x for x in expected.split(",") if x])
    assert sum(r.n_assign for r in found) > 0


def test_odd_texts(spark, tmp_path):
    # Credentials made up for the test.
    texts = [None, "", "secret: token = abcdefgh", "é API_KEY='abcdef' apikey=abc", "toKen=abcdefgh",
             "AKIA" + "A1" * 8, "AKIAAKIA", "f" * 24 + "g" + "0" * 23, "token=" + "ab" * 50_000,
             "-----BEGIN RSA PRIVATE KEY-----\nabc=\n", "postgres://me:pass@host/db"]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, blob string")
    out = {r.doc_id: r.spans for r in scan_versions(docs, str(tmp_path / "ledger")).collect()}
    for n, text in enumerate(texts):
        assert base_of(",".join(f"{s.kind}:{s.start}:{s.end}" for s in out[n])) == brute_force(text)
    assert [s.kind for s in out[9]] == ["private_key"] and [s.kind for s in out[10]] == ["url_login"]
    assert scan_versions(docs.limit(0), str(tmp_path / "other")).count() == 0


def test_only_unseen_pairs_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = spark.createDataFrame([("a", "token=abcdef"), ("b", "token=abcdef")], "path string, text string")
    second = spark.createDataFrame([("a", "changed"), ("c", "token=abcdef")], "path string, text string")
    scan_versions(first, ledger)
    assert spark.read.parquet(ledger).count() == 1
    found = {r.path: len(r.spans) for r in scan_versions(second, ledger).collect()}
    assert found == {"a": 0, "c": 1} and spark.read.parquet(ledger).count() == 2
    more = (*RULES, Rule("word", "changed"))
    found = {r.path: len(r.spans) for r in scan_versions(second, ledger, more, rules_version=2).collect()}
    assert found == {"a": 1, "c": 1} and spark.read.parquet(ledger).count() == 4
