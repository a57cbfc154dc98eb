import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from augur.llm.mixing import Weight, mix, mixed_documents, source_targets, words
from augur.tables import load


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by resharing the excess until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[n % len(weights)] for n, s in enumerate(names)}
    targets, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        if not above:
            return targets | {s: left * weight[s] / total for s in open_}
        targets |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        open_ -= above
    return targets


def test_whole_table(spark, medium):
    docs = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")))
            for r in load(spark, medium, "documents").collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for source, size in docs.values():
        sizes[source] += size
    targets = shared_out(sizes)
    rows = mixed_documents(spark, medium).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.source, r.size) == docs[r.doc_id] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source]) and 0 <= r.taken <= 2 * r.size
        assert r.taken == sum(p.words for p in r.passes)
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    again = mixed_documents(spark, medium).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_positions_follow_the_weights(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(10).alias("size"),
                                    F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"))
    rows = mix(docs, weights=[Weight(1, 0.8), Weight(1, -0.8)], share=1.0, slices=8).collect()
    firsts = [r.passes[0].position for r in rows if r.passes]
    assert firsts == sorted(firsts) and 0 <= firsts[0] and firsts[-1] <= 1
    early = sum(p.words for r in rows if r.source == "a" for p in r.passes if p.position < 0.5)
    # The integral of 0.2 + 1.6 t up to 0.5 is 0.3 of the source's 20,000 words.
    assert early == pytest.approx(0.3 * 20_000, abs=20)


def test_caps_are_reshared(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 0, "é": 40, None: 7}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    assert found == pytest.approx(shared_out(sizes))


def test_odd_rows(spark):
    rows = [(1, "a b", None, 1), (1, "a b", None, 1), (None, None, "s", 2), (2, "", "s", 3), (3, " \n", "t", 4),
            (4, "x y z\x0bq " * 30_000, "u", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int") \
        .withColumn("size", words(F.col("text")))
    out = mix(docs).collect()
    assert sorted((r.size, r.source or "") for r in out) == [(0, "s"), (0, "s"), (0, "t"), (2, ""), (2, ""), (90_000, "u")]
    assert all(r.taken <= 2 * r.size for r in out)
    assert mix(docs.limit(0)).count() == 0


def test_further_columns_may_have_any_name(spark):
    names = ["row", "_source", "_size", "_order", "_slice", "_at", "_first", "rise"]
    docs = spark.createDataFrame([(n, "a", 10, *names) for n in range(4)], ["doc_id", "source", "size", *names])
    assert [list(r[3:3 + len(names)]) for r in mix(docs).collect()] == [names] * 4
