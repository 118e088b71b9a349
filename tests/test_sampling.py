"""Rebalancing factor and the seeded hash split."""

from pyspark.sql import functions as F

from riskframe.operators import sampling


def _labels(spark, positives, total):
    rows = [(i, 1 if i < positives else 0) for i in range(total)]
    return spark.createDataFrame(rows, "row_id bigint, Target int")


def _balance(spark, positives, total):
    return sampling.class_balance(_labels(spark, positives, total)).first().asDict()


def test_twenty_rows_two_positive(spark):
    df = _labels(spark, 2, 20)
    out = sampling.upsample_minority(df)
    counts = {r.Target: r["count"] for r in out.groupBy("Target").count().collect()}
    assert counts == {1: 8, 0: 18}


def test_factor_table(spark):
    assert _balance(spark, 5, 200) == {"total": 200, "positives": 5, "pct": 3, "k": 10, "rows_after": 250}
    assert _balance(spark, 1, 1000)["k"] == 30
    assert _balance(spark, 1, 1000)["rows_after"] == 1030
    assert _balance(spark, 0, 100)["k"] == 0
    assert _balance(spark, 31, 100)["k"] == 0
    assert _balance(spark, 29, 200)["pct"] == 14


def test_no_positives_leaves_table_unchanged(spark):
    df = _labels(spark, 0, 50)
    assert sampling.upsample_minority(df).count() == 50


def test_split_is_disjoint_complete_and_partition_independent(spark):
    df = spark.range(20000).withColumnRenamed("id", "row_id")
    sides = sampling.assign_sides(df)
    again = sampling.assign_sides(df.repartition(7).unionByName(df.limit(100)))
    a = {r.row_id: r.side for r in sides.collect()}
    b = {r.row_id: r.side for r in again.collect()}
    assert a == b and len(a) == 20000
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert abs(share - 0.3) <= 0.01
    train, test = sampling.split_train_test(df)
    assert train.join(test, "row_id").count() == 0
    assert train.count() + test.count() == 20000


def test_split_depends_on_seed(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    a = sampling.assign_sides(df, seed=1).where(F.col("side") == "test").count()
    b = sampling.assign_sides(df, seed=1).where(F.col("side") == "test").count()
    c = sampling.assign_sides(df, seed=2).select("row_id", "side").exceptAll(
        sampling.assign_sides(df, seed=1).select("row_id", "side")).count()
    assert a == b and c > 0
