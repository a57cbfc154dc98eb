import pytest
from pyspark.sql import functions as F

from augur.plans import credit, shared
from augur.tables import load


def test_pruning_levels_are_ordered(spark, medium):
    rows = credit.tree_cv_table(spark, medium).orderBy("n_splits").collect()
    assert rows[0].n_splits == 0 and rows[0].rel_error == pytest.approx(1) and len(rows) > 1
    for a, b in zip(rows, rows[1:]):
        assert a.n_splits < b.n_splits and a.complexity > b.complexity and a.rel_error >= b.rel_error


def test_more_levels_than_bins(spark, small, tmp_path):
    many = F.concat(F.lit("level "), F.pmod(F.xxhash64("key"), F.lit(90)))
    for table, key, column in (("documents", "doc_id", "lang"), ("customer", "c_custkey", "c_mktsegment")):
        load(spark, small, table).withColumn("key", F.col(key)).withColumn(column, many).drop("key") \
            .write.parquet(str(tmp_path / f"{table}.parquet"))
    for table in ("labels", "orders"):
        load(spark, small, table).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert shared.document_quality_classifier(spark, str(tmp_path)).filter("p_quality BETWEEN 0 AND 1").count() > 0
    assert shared.customer_segment_tree(spark, str(tmp_path)).count() > 0
