"""Operators on small frames built in the test, against brute force and worked values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from augur.functions.hashing import hash_u32, py_hash_u32
from augur.models.network import XOR_WEIGHTS, score_from_table, weight_table
from augur.operators import metrics
from augur.operators.ordering import with_group_position, with_position
from augur.operators.profile import exact_quantiles


def test_hash_matches_worked_value(spark):
    assert py_hash_u32(42, 7) == 1409445407
    assert spark.range(1).select(hash_u32(42, F.lit(7))).first()[0] == 1409445407


def test_global_position_and_running_sum(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"id": np.arange(500), "g": rng.integers(0, 3, 500), "v": rng.normal(size=500)})
    df = spark.createDataFrame(pdf)
    out = with_position(df, [F.col("v").desc(), F.col("id")], running={"cum": F.col("v")}, n_buckets=7).toPandas()
    want = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    want["position"] = np.arange(1, 501)
    want["cum"] = want["v"].cumsum()
    got = out.set_index("id").loc[want["id"]]
    assert (got["position"].to_numpy() == want["position"].to_numpy()).all()
    assert np.allclose(got["cum"].to_numpy(), want["cum"].to_numpy())
    grp = with_group_position(df, ["g"], [F.col("id")], running={"c": F.col("v")}).toPandas()
    for g, part in pdf.groupby("g"):
        part = part.sort_values("id")
        mine = grp[grp.g == g].sort_values("id")
        assert (mine["position"].to_numpy() == np.arange(1, len(part) + 1)).all()
        assert np.allclose(mine["c"].to_numpy(), part["v"].cumsum().to_numpy())


def test_exact_quantiles_interpolate(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, [], "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["id"]).collect()}
    arr = np.array([v for v in vals if v is not None])
    for p, q in got.items():
        assert math.isclose(q, float(np.quantile(arr, p)))


def _brute_knn(q, c, k):
    out = {}
    for qi, qx in q:
        d = sorted(((math.dist(qx, cx), ci) for ci, cx in c))
        out[qi] = [ci for _, ci in d[:k]]
    return out


def test_binary_metrics_worked_example(spark):
    labels = [1, 0, 1, 1, 0, 0]
    scores = [0.9, 0.8, 0.8, 0.5, 0.3, 0.0]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, score double")
    r = metrics.binary_loss_at_cutoff(df, []).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (2, 1, 1, 2)
    assert math.isclose(r.error, 1 / 3)
    assert math.isclose(r.deviance, 5.975528, rel_tol=1e-6)
    assert math.isclose(metrics.auc(df, []).first()["auc"], 5 / 6)
    counts = metrics.binary_loss_at_cutoff(df.withColumn("m", F.lit("x")), ["m"])
    assert math.isclose(metrics.expected_value(counts, ["m"], 0.0, -0.8, 0.0, 39.2).first()["profit"], 77.6)
    curve = metrics.cutoff_curves(df, []).orderBy(F.col("cutoff").desc()).collect()
    assert curve[0].tp == 0 and curve[-1].tpr == 1.0 and curve[-1].fpr == 1.0


def test_block_folds_sizes(spark):
    from augur.plans.bikes import fold_table
    df = spark.range(23).select(F.col("id").alias("obs_id"))
    sizes = sorted(fold_table(df, k=5).groupBy("fold_block").count().toPandas()["count"].tolist())
    assert sizes == [3, 5, 5, 5, 5]


def test_xor_network_forward_pass(spark):
    pts = spark.createDataFrame([(-1.0, -1.0), (-1.0, 1.0), (1.0, -1.0), (1.0, 1.0)], "x1 double, x2 double")
    p = score_from_table(pts, [F.col("x1"), F.col("x2")], weight_table(spark, XOR_WEIGHTS))
    got = [round(r[0], 6) for r in pts.select(p).collect()]
    assert got == [0.078137, 0.836523, 0.924202, 0.055862]


def test_predictions_from_neighbours_leave_out_rated_movies(spark):
    from augur.plans.ratings import _item_predictions
    near = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.25), (2, 1, 0.5), (4, 3, 1.0)], "movie_id long, neighbour_id long, sim double")
    z = spark.createDataFrame([(7, 2, 1.0), (7, 3, -1.0), (8, 1, 2.0)], "user_id long, movie_id long, z double")
    stats = spark.createDataFrame([(7, 3.0, 2.0), (8, 4.0, None)], "user_id long, mean_u double, sd_u double")
    found = {(r.user_id, r.movie_id): r.pred for r in _item_predictions(z, near, stats).collect()}
    assert found == {(7, 1): 3 + 2 * 0.25 / 0.75, (7, 4): 1.0, (8, 2): 4.0}
