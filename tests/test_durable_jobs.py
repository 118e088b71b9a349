"""Jobs that must give the same result however tables are stored and runs are divided."""

import datetime as dt
import os

from pyspark.sql import functions as F

from riskframe.functions.numbers import strict_decimal
from riskframe.operators import decisions
from riskframe.operators.models import train_forest
from riskframe.operators.sampling import assign_sides, class_balance
from riskframe.plans import application_reports, decision_reports
from riskframe.schema import FEATURES, LABEL
from riskframe.sources.csv_sink import read_csv, write_csv
from riskframe.sources.decision_log import append_new_decisions, read_decision_log
from riskframe.sources.tables import load_table
from riskframe.streaming.decision_stream import DecisionStream
from tests.support import copy_with_odd_labels

T0 = dt.datetime(2026, 3, 1, 12)
SCORED = ("submission_id bigint, application_id bigint, submitted_at timestamp, inputs array<string>, "
          "lr string, rf string, lr_probability double, rf_probability double")
REVIEWS = "review_id bigint, application_id bigint, decided_at timestamp, comments string"


def test_forest_does_not_depend_on_input_partitions(spark):
    columns = [((F.col("id") * (i + 3)) % 97).cast("double").alias(f) for i, f in enumerate(FEATURES)]
    rows = spark.range(3000).select(*columns, (F.col("id") % 97 % 7 == 0).cast("int").alias(LABEL))
    found = {tuple(train_forest(rows.repartition(n), partitions=8).stages[-1].featureImportances) for n in (1, 3, 7)}
    assert len(found) == 1


def test_texts_survive_export(spark, scratch):
    # Made-up texts with all that CSV treats specially.
    texts = [" padded\t", "", None, 'a "quoted", word', "two\nlines", "\\", "NULL", "ü"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = write_csv(table, os.path.join(scratch, "export"))
    assert {tuple(r) for r in read_csv(spark, path, table.schema).collect()} == set(enumerate(texts))


def test_decimals_are_exact_and_bounded(spark):
    cases = {"1e-19": False, "0.1234567890123456789": False, "1e-10000000": False, "1e10000000": False,
             "1e99999999999": False, "0.5": True, "100e-20": True, "0e-50": True, "0.1230000000000000000000": True,
             "1.5e3": True, "1e20": False}
    rows = spark.createDataFrame([(c,) for c in cases], "text string").select("text", strict_decimal(F.col("text")).alias("value"))
    assert {r.text: r.value is not None for r in rows.collect()} == cases


def test_splits_of_two_seeds_are_independent(spark):
    keys = spark.range(20_000).select(F.col("id").alias("row_id"))
    first = assign_sides(keys, seed=1225).filter("side = 'test'").select("row_id")
    for seed in (1226, 1230):
        both = first.join(assign_sides(keys, seed=seed).filter("side = 'test'"), "row_id").count()
        assert 0.25 < both / first.count() < 0.35


def test_class_balance_of_an_empty_table(spark):
    row = class_balance(spark.createDataFrame([], f"{LABEL} int")).first()
    assert (row.total, row.k, row.rows_after) == (0, 0, 0)


def test_waiting_review_is_matched_without_new_reviews(spark, scratch):
    paths = {name: os.path.join(scratch, name) for name in ("scored", "validated", "reviews", "work")}
    spark.createDataFrame([], SCORED).write.parquet(paths["scored"])
    spark.createDataFrame([], "application_id bigint, accepted boolean").write.parquet(paths["validated"])
    spark.createDataFrame([(1, 10, T0, "made-up comment")], REVIEWS).write.parquet(paths["reviews"])

    def run():
        stream = DecisionStream(spark, paths["reviews"], paths["scored"], paths["validated"], paths["work"])
        stream.run_available()
        return stream

    stream = run()
    assert (stream.log().count(), stream.unmatched().count(), stream.rejected().count()) == (0, 1, 0)
    spark.createDataFrame([(5, 10, T0, ["x"] * 10, "0.0", "1.0", 0.1, 0.9)], SCORED).write.mode("append").parquet(paths["scored"])
    spark.createDataFrame([(10, True)], "application_id bigint, accepted boolean").write.mode("append").parquet(paths["validated"])
    stream = run()
    assert ([r.review_id for r in stream.log().collect()], stream.unmatched().count()) == ([1], 0)


def test_streams_read_tables_of_several_files(spark, sf001, scratch):
    for name in ("applications", "reviews", "borrowers"):
        load_table(spark, sf001, name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    streamed = application_reports.score_stream(spark, scratch)
    batch = application_reports.score_applications(spark, scratch)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0
    log = decision_reports.stream_record_decisions(spark, scratch)
    assert log.count() == decision_reports.record_decisions(spark, scratch).count() > 0


def test_hot_application_is_reduced_before_it_is_joined(spark):
    scored = spark.range(4000).select(
        F.col("id").alias("submission_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("application_id"),
        F.lit(T0).alias("submitted_at"), F.array(F.lit("x")).alias("inputs"), F.lit("0.0").alias("lr"), F.lit("1.0").alias("rf"))
    reviews = spark.createDataFrame([(i, 1 if i % 2 else i, T0, "made up") for i in range(1, 400)], REVIEWS)
    built = decisions.build_decisions(reviews, scored)
    # What is joined has a row for each application, written before.
    read = built._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in read
    assert built.filter("application_id = 1").select("submission_id").distinct().collect()[0][0] == 3998


def test_durable_log_over_two_runs(spark, scratch):
    log = os.path.join(scratch, "log")
    scored = spark.createDataFrame([(5, 10, T0, ["x"] * 10, "0.0", "1.0", 0.1, 0.9)], SCORED)
    first = spark.createDataFrame([(2, 10, T0, "made up")], REVIEWS)
    both = first.union(spark.createDataFrame([(1, 10, T0 - dt.timedelta(days=1), "earlier")], REVIEWS))
    for reviews in (first, both, both):
        append_new_decisions(decisions.build_decisions(reviews, scored), log)
    records = read_decision_log(spark, log)
    listed = decisions.decision_history(records).orderBy("seq").collect()
    assert [(r.seq, r.origin, r.origin_id) for r in listed] == [(1, "review", "1"), (2, "review", "2")]
    assert decisions.lookup_decision(records, records.select("id").limit(1)).count() == 1


def test_release_from_an_export_with_odd_labels(spark, sf001, scratch):
    folder = copy_with_odd_labels(spark, sf001, scratch)
    scored = application_reports.retrain_and_score(spark, folder, f"{scratch}/release")
    assert scored.count() == application_reports.score_applications(spark, folder).count() > 0
    assert {r.model for r in spark.read.parquet(f"{scratch}/release/test-auc").collect()} == {"logistic", "forest"}
