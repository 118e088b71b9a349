"""CSV export: no clobbering, one named file on request."""

import os

import pytest

from riskframe.sources.csv_sink import write_csv


def test_single_file_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (2, 3, float("nan"))], "a bigint, b int, c double")
    target = os.path.join(scratch, "out.csv")
    write_csv(df, target, single_file=True)
    assert os.path.isfile(target)
    assert sorted(os.listdir(scratch)) == ["out.csv"]
    with open(target) as fh:
        assert fh.readline().strip() == "a,b,c"
    back = spark.read.schema(df.schema).option("header", "true").csv(target)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_existing_path_is_refused_and_untouched(spark, scratch):
    target = os.path.join(scratch, "taken.csv")
    with open(target, "w") as fh:
        fh.write("keep me")
    df = spark.createDataFrame([(1,)], "a int")
    for single in (True, False):
        with pytest.raises(FileExistsError):
            write_csv(df, target, single_file=single)
    with open(target) as fh:
        assert fh.read() == "keep me"


def test_folder_output(spark, scratch):
    df = spark.range(100).repartition(3)
    target = os.path.join(scratch, "parts")
    write_csv(df, target)
    back = spark.read.schema("id bigint").option("header", "true").csv(target)
    assert back.count() == 100
