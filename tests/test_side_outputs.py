"""Reports and derived tables that jobs write beside their returned result."""

from augur.plans import credit, prospects
from augur.tables import load


def test_complete_cases_reports_dropped_rows(spark, small, tmp_path):
    kept = credit.complete_cases(spark, small, report_path=str(tmp_path))
    rep = spark.read.parquet(f"{tmp_path}/dropped_rows").first()
    assert rep["n_rows"] == load(spark, small, "loan_applicants").count()
    assert rep["n_rows"] - rep["n_dropped"] == kept.count()


def test_mailing_targeting_writes_deviance_and_list(spark, small, tmp_path):
    out = mailing_pdf = prospects.mailing_targeting(spark, small, out_path=str(tmp_path))
    dev = spark.read.parquet(f"{tmp_path}/validation_deviance").collect()
    assert {r["model"] for r in dev} == {"logistic", "forest", "boosting"}
    best = min(dev, key=lambda r: (r["deviance"], r["model"]))["model"]
    assert {r["model"] for r in out.select("model").distinct().collect()} == {best}
    mailed = {r["prospect_id"] for r in mailing_pdf.filter("mailed").collect()}
    listed = {r["prospect_id"] for r in spark.read.parquet(f"{tmp_path}/mailing_list").collect()}
    assert mailed == listed


def test_feature_elimination_reports_final_ranking(spark, small, tmp_path):
    prospects.feature_elimination(spark, small, report_path=str(tmp_path)).count()
    rank = spark.read.parquet(f"{tmp_path}/feature_ranking").orderBy("rank").collect()
    assert [r["feature"] for r in rank] and sorted(r["feature"] for r in rank) == sorted(prospects.FEATURES)
    assert all(a["mean_importance"] >= b["mean_importance"] for a, b in zip(rank, rank[1:]))
