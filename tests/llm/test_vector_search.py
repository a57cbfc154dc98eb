import os

import numpy as np
import pytest

from augur.llm.vector_search import nearest, nearest_embeddings
from augur.tables import load


def brute_force(rows, asked, k):
    ids = np.array(sorted(rows))
    matrix = np.array([rows[i] for i in ids], float)
    out = {}
    for q in asked:
        scores = (matrix * np.array(rows[q], float)).sum(axis=1)
        order = [n for n in np.lexsort((ids, -scores)) if ids[n] != q][:k]
        out[q] = [(int(ids[n]), scores[n]) for n in order]
    return out


def by_query(found):
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_whole_table(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = {r.vec_id: r.embedding for r in load(spark, folder, "embeddings").collect()}
    expected = brute_force(rows, [i for i in rows if i % 20 == 0], 20)
    found = by_query(nearest_embeddings(spark, folder).collect())
    assert set(found) == set(expected)
    hits = 0
    for q, neighbours in found.items():
        assert len(neighbours) == 20
        hits += len({i for i, _ in neighbours} & {i for i, _ in expected[q]})
        assert all(s == pytest.approx(np.dot(np.array(rows[q], float), np.array(rows[i], float)), abs=1e-12)
                   for i, s in neighbours)
    assert hits >= 0.93 * 20 * len(expected)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(n, [1.0, 2.0]) for n in range(60)] + [
        (100, [3.0, 0.0]), (100, [3.0, 0.0]), (101, None), (102, [0.0, 0.0]), (103, [nan, 1.0]), (104, [inf, 1.0]),
        (105, [None, 1.0]), (106, [1.0]), (107, []), (None, [1.0, 1.0]), (108, [-1.0, -1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, id string")
    found = by_query(nearest(df, df.filter("vec_id in (0, 59, 100, 101, 102, 103)"), k=3).collect())
    assert found == {0: [(1, 5.0), (2, 5.0), (3, 5.0)], 59: [(0, 5.0), (1, 5.0), (2, 5.0)],
                     100: [(0, 3.0), (1, 3.0), (2, 3.0)]}
    few = df.filter("vec_id >= 100")
    assert by_query(nearest(few, few).collect()) == {100: [(108, -3.0)], 108: [(100, -3.0)]}
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_a_row_repeated_more_often_than_k_counts_once(spark):
    rows = [(n, [1.0, n / 100]) for n in range(1, 40)] + [(99, [5.0, 5.0])] * 30
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.filter("vec_id = 1"), 20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [99, *range(39, 20, -1)]
