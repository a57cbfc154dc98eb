"""Row binding, column binding, index-set complements, numeric helpers and the
CSV scan on small frames built in the test, with odd rows."""

import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from augur.functions.numeric import floor_at, label_above, logistic, round_half_even
from augur.operators.combine import bind_columns, bind_rows, complement_rows
from augur.sources.scans import scan_csv


def test_bind_columns_reports_each_side(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n")], "id long, r string")
    att = spark.createDataFrame([(2, 0.5), (3, 0.7), (None, 0.9)], "id long, p double")
    got = Counter((r.id, r.r, r.p, r.side) for r in bind_columns(rows, att, "id").collect())
    assert got == Counter([(1, "a", None, "rows_only"), (2, "b", 0.5, "both"), (2, "b2", 0.5, "both"),
                           (None, "n", None, "rows_only"), (3, None, 0.7, "attached_only"),
                           (None, None, 0.9, "attached_only")])


def test_bind_rows_fills_missing_and_splits_back(spark):
    train = spark.createDataFrame([(1, 10.0, 3), (2, None, 4)], "id long, x double, y int")
    score = spark.createDataFrame([(3, 1.5), (3, 1.5)], "id long, x double")
    both = bind_rows([train, score], ["train", "score"])
    assert both.columns == ["id", "x", "y", "part"]
    back = {p: Counter(tuple(r)[:3] for r in both.filter(F.col("part") == p).collect()) for p in ("train", "score")}
    assert back["train"] == Counter([(1, 10.0, 3), (2, None, 4)])
    assert back["score"] == Counter([(3, 1.5, None), (3, 1.5, None)])


def test_complement_rows_keeps_multiplicity(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "n")], "id long, v string")
    index = spark.createDataFrame([(1,), (1,), (3,), (9,)], "id long")
    got = Counter((r.id, r.v, r.inside) for r in complement_rows(rows, index, "id").collect())
    assert got == Counter([(None, "n", False), (1, "a", True), (1, "a", True), (2, "b", False), (3, "c", True)])


def test_numeric_helpers(spark):
    df = spark.createDataFrame([(25.0,), (35.0,), (-15.0,), (24.4,), (None,), (800.0,), (-800.0,)], "x double")
    got = df.select(round_half_even(F.col("x"), -1).alias("r"), logistic(F.col("x")).alias("s"),
                    floor_at(F.col("x")).alias("f"), label_above(F.col("x"), 24.4).alias("l")).collect()
    assert [r.r for r in got] == [20.0, 40.0, -20.0, 20.0, None, 800.0, -800.0]
    assert [r.f for r in got] == [25.0, 35.0, 0.0, 24.4, None, 800.0, 0.0]
    assert [r.l for r in got] == [1, 1, 0, 0, None, 1, 0]
    for r, x in zip(got, [25.0, 35.0, -15.0, 24.4, None, 800.0, -800.0]):
        if x is None:
            assert r.s is None
        else:
            assert math.isclose(r.s, 1 / (1 + math.exp(-x)) if x > -700 else 0.0, abs_tol=1e-12)


def test_scan_csv_with_schema_and_null_spellings(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("id,score,name,extra\n1,2.5,ann,x\n2,NA,,y\n3,oops,NA,z\n4,,bob,w\n")
    got = scan_csv(spark, str(path), schema="id long, score double, name string").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, 2.5, "ann"), (2, None, None), (3, None, None), (4, None, "bob")]
    inferred = scan_csv(spark, str(path), null_values=("NA", ""))
    assert dict(inferred.dtypes)["id"] == "int"
    assert [r.name for r in inferred.orderBy("id").collect()] == ["ann", None, None, "bob"]
