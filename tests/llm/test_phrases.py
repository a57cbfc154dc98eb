import re
from collections import Counter

from augur.llm.phrases import collocations, document_collocations, phrase_counts
from augur.tables import load


def brute_force(rows, least=30, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                found.update(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        phrases = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        covers = Counter()
        for p, n in phrases.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    part = p[at:at + size]
                    covers[part] = max(covers[part], n)
        kept = []
        for p, a in phrases.items():
            if 100 * covers[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


def test_whole_table_matches_brute_force(spark, medium):
    docs = load(spark, medium, "documents")
    found = document_collocations(spark, medium).collect()
    assert len(found) > 100
    assert sorted(map(tuple, found)) == brute_force([(r.lang, r.text) for r in docs.select("lang", "text").collect()])


def test_odd_texts_and_small_groups(spark):
    texts = [(None, "New York, new york new york"), ("en", None), ("en", ""), ("en", " \t.;"), ("en", "a b c d e " * 40),
             ("en", "a b c d e\x85f\x00 g " * 3), ("fr", "É é É é x É é"), ("und", "new\tyork!"), ("en", "one " * 5_000),
             ("en", "a b c d e " * 40), ("fr", "Z.z,z z;" * 9)]
    docs = spark.createDataFrame(texts, "lang string, text string").selectExpr("*", "'x' as phrase", "1 as n")
    for group_size, bits in ((2_000_000, 26), (500, 26), (500, 6)):  # large prefixes are split; a full bitmap only costs time
        found = collocations(phrase_counts(docs, least=2, group_size=group_size, bits=bits), top=30)
        assert sorted(map(tuple, found.collect())) == brute_force(texts, least=2, top=30)
    assert collocations(phrase_counts(docs.limit(0))).count() == 0


def test_products_beyond_64_bits(spark):
    big = 10 ** 16
    rows = [("en", "a", 1, 2 * big), ("en", "b", 1, big + 1), ("en", "a b", 2, big)]
    found = collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).collect()
    assert [r.score for r in found] == [2_000_000 * big // (3 * big + 1)]
