import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from augur.llm.quality import document_grades, features, fit_grades, grade_documents, graded_documents, with_grades
from augur.tables import load


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    graded = grade_documents(docs.filter(held_out), docs, labels.filter(~held_out))
    kept = {r.grade: r.kept for r in graded.join(document_grades(labels), "doc_id").groupBy("grade")
            .agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept[2] > 0.97 and kept[1] < 0.25 and kept[0] < 0.35


def test_every_document_is_graded_once(spark, small):
    rows = graded_documents(spark, small).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == load(spark, small, "documents").count()
    assert all(0 <= r.top_grade_probability <= 1 and 0 <= r.expected_grade <= 2 for r in rows)


def test_thresholds_recover_an_ordered_score():
    rng = np.random.default_rng(1)
    present = rng.random((3000, 6)) < 0.5
    score = present @ np.array([2.0, 1.0, 0.5, 0.0, -1.0, -2.0]) + rng.logistic(size=3000)
    grades = np.digitize(score, [-1.0, 1.5])
    model = fit_grades([np.flatnonzero(row).astype(np.int32) for row in present], grades, rounds=600)
    assert model.thresholds == pytest.approx([-1.0, 1.5], abs=0.35)
    assert model.weights[:6] == pytest.approx([2.0, 1.0, 0.5, 0.0, -1.0, -2.0], abs=0.35)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "word " * 50_000, None)],
                                 "doc_id long, text string, keep string")
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    rows = grade_documents(docs, docs, labels).collect()
    assert len(rows) == 3 and all(r.keep in (True, False) for r in rows)
    assert grade_documents(docs.limit(0), docs.limit(0), labels.limit(0)).count() == 0
    model = fit_grades([], np.array([], int))
    assert with_grades(docs, model).count() == 3 and len(features(None)) > 0
    named = with_grades(docs.selectExpr("doc_id", "text", "'a' AS score", "'b' AS row", "'c' AS _score"), model)
    assert {(r.score, r.row, r._score) for r in named.collect()} == {("a", "b", "c")}
