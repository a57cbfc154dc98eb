import re
from collections import Counter

from augur.llm.spelling import count_words, near_words, spelling_variants
from augur.tables import load


def one_edit_away(word, letters):
    """All strings that differ from ``word`` by exactly one inserted, deleted or replaced letter."""
    cuts = [(word[:at], word[at:]) for at in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} \
        | {a + c + b[1:] for a, b in cuts if b for c in letters if c != b[0]}


def brute_force(counts, min_letters=6, least=5, ratio=5):
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= min_letters and n >= least}
    letters = set("".join(words))
    near = {w: [v for v in one_edit_away(w, letters) if v in words] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= ratio * words[word] else None
    rows = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, words[word], len(near[word]), words[form] if form else None))
    return sorted(rows)


def test_whole_table_matches_brute_force(spark, small):
    docs = load(spark, small, "documents")
    expected = Counter()
    for r in docs.select("text").collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or "")
        expected.update(re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = count_words(docs)
    assert {r.word: r.n for r in counts.collect()} == expected
    found = sorted(map(tuple, spelling_variants(counts, least=2, ratio=2).collect()))
    assert found == brute_force(expected, least=2, ratio=2)
    assert sum(r[1] is not None for r in found) > 50


def test_odd_words(spark):
    counts = {"letter": 3000, "leter": 9999, "lettex": 500, "lettexx": 80, "lettexxz": 16, "lettez": 500, "émigré": 50,
              "émigrés": 10, "emigre": 7, "abcdef": 5, "rare": 900, "seldom": 4, "x" * 300: 9, "x" * 299: 90, None: 70,
              "letters": 600, "aletter": 600}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").selectExpr("*", "'x' as form", "1 as key")
    for symbols in (2, 8, 40):
        assert sorted(map(tuple, spelling_variants(rows, symbols=symbols).collect())) == brute_force(counts)
    assert spelling_variants(rows.limit(0)).count() == 0
    long = spark.createDataFrame([("ab" * 1000, 9), ("ab" * 1000 + "c", 90)], "word string, n long")
    assert [r.n_near for r in spelling_variants(long).collect()] == [1, 1]
    assert near_words(spark.createDataFrame([("", 1), ("a", 1)], "word string, n long")).count() == 2


def test_no_vocabulary_passes_through_the_driver(spark):
    counts = spark.createDataFrame([("lantern", 90), ("lantrn", 6), ("lanterns", 7)], "word string, n long")
    found = spelling_variants(counts, min_letters=6)
    assert {(r.word, r.root) for r in found.collect()} == {("lantern", "lantern"), ("lantrn", "lantern"), ("lanterns", "lantern")}
    for joined in (found, near_words(counts)):
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
