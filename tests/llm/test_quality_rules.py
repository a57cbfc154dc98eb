import re
from collections import Counter

import pytest

from augur.llm.quality_rules import binomial_tail, checked_documents, judge, text_counts
from augur.tables import load


def brute_force(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {at + n for at, w in enumerate(windows) if found[w] > 1 for n in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_of_odd_texts():
    for text in (None, "", " \t\n", "a b c a b c", "a a a a", "x\n\n x\nx\nx \n", "é\x85b #<é >\x1c&", "one two " * 50_000, "a b"):
        assert text_counts(text)[:5] == brute_force(text)


def test_binomial_tail():
    assert binomial_tail(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    assert binomial_tail(1, 10, 0.2) == pytest.approx(0.8 ** 10 + 10 * 0.2 * 0.8 ** 9)
    assert binomial_tail(5, 10, 0.1) == 1 and binomial_tail(0, 0, 0.1) == 1
    assert binomial_tail(900_000, 100_000_000, 0.01) < 1e-9


def test_whole_table(spark, medium):
    docs = load(spark, medium, "documents").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = checked_documents(spark, medium).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, *rest = brute_force(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n_words, *rest)
        assert r.base_failed == (n_words < 50 or 100 * r.n_repeat_words > 50 * n_words)
        assert not (r.base_failed and r.kept)


def test_bad_documents_go_and_good_ones_stay_within_the_risk(spark):
    # Made-up documents: 'vileness' stands in all toxic ones; nobody rated the French ones.
    rows, labels = [], []
    for n in range(6000):
        words = [f"w{(n * 7 + k * k) % 997}" for k in range(80)]
        toxic = n % 5 == 0
        rows.append((n, "fr" if n % 10 > 7 else None, " ".join(words + ["vileness"] * toxic), "x"))
        if n % 10 <= 7:
            labels.append((n, 1, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, kept string")
    found = judge(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), risk=0.02).collect()
    assert len(found) == 6000
    rated = [r for r in found if r.doc_id % 10 <= 7]
    assert not any(r.kept for r in rated if r.doc_id % 5 == 0)
    clean = [r.kept for r in rated if r.doc_id % 5]
    assert clean.count(False) <= 0.02 * len(clean)
    assert all(r.kept for r in found if r.doc_id % 10 > 7)
    odd = spark.createDataFrame([(1, None, None, 1), (1, "en", "", 2), (2, "en", "a b " * 40, 3)], "doc_id long, lang string, text string, kept int")
    none = spark.createDataFrame([(None, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    assert [r.kept for r in judge(odd, none).collect()] == [False] * 3
    assert judge(docs.limit(0), none).count() == 0
