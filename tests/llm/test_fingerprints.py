import hashlib
from collections import Counter

import numpy as np

from augur.llm.fingerprints import compare_with_next, document_fingerprints, fingerprint, likeness, samples, written
from augur.tables import load


def similarity(a, b):
    """Generalized Jaccard similarity of the word pairs, counted directly."""
    a, b = (Counter(zip(["", *t.split()], [*t.split(), ""], strict=True)) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def edited(text, following):
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def test_whole_table(spark, small):
    texts = {r.doc_id: r.text or "" for r in load(spark, small, "documents").collect()}
    ids = sorted(texts)
    following = dict(zip(ids, [*ids[1:], ids[0]], strict=True))
    rows = document_fingerprints(spark, small).collect()
    assert sorted(r.doc_id for r in rows) == ids
    errors = []
    for r in rows:
        text, after = texts[r.doc_id], texts[following[r.doc_id]]
        changed = edited(text, after)
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert r.fingerprint == written(samples(text)) and r.edited_fingerprint == written(samples(changed))
        errors += [r.near_edited - similarity(text, changed), r.near_next - similarity(text, after)]
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.06


def test_weights_count():
    rng = np.random.default_rng(3)
    errors = []
    for trial in range(200):  # words of their own draw their own random values
        words = [f"{trial}{letter}" for letter in "abcdefghi"]
        a = " ".join(rng.choice(words[:6], 300))
        b = " ".join([*a.split()[:200], *rng.choice(words[3:], 300)])
        errors.append(likeness(samples(a), samples(b)) - similarity(a, b))
    assert abs(np.mean(errors)) < 0.015


def test_odd_rows(spark):
    rows = [(5, None, "x"), (3, "", "x"), (3, "b c", "x"), (9, "é" * 9, None), (None, "gone", "x"), (4, "w " * 70_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slice string")
    out = compare_with_next(docs).collect()
    assert sorted(r.doc_id for r in out) == [3, 3, 4, 5, 9]
    assert {r.n_chars for r in out if r.doc_id == 3} == {0, 3}
    only = compare_with_next(docs.filter("doc_id = 9")).collect()
    assert [(r.near_edited, r.near_next) for r in only] == [(1.0, 1.0)]
    assert compare_with_next(docs.limit(0)).count() == 0
    assert len({r[0] for r in docs.filter("text is null or text = ''").select(fingerprint("text")).collect()}) == 1
