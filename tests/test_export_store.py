"""The lasting table of exports: each file once, every line accounted for."""

import pytest
from pyspark.sql import functions as F
from riskframe.schema import EXPORT_HEADER
from riskframe.sources import export_store
from riskframe.sources.export_store import ingest_exports, read_exports, read_malformed, read_register

GOOD = "1,0,0.5,40,0,0.2,NA,3,0,1,0,2"


def _lines(spark, **files):
    return spark.createDataFrame([(f, line) for f, lines in files.items() for line in lines], "file_name string, line string")


def test_each_file_is_loaded_once_and_accounted_for(spark, scratch):
    assert read_exports(spark, scratch).count() == read_register(spark, scratch).count() == 0
    ingest_exports(_lines(spark, a=[EXPORT_HEADER, GOOD, GOOD, "", "x,y"]), scratch)
    # A file that was loaded stays as it is, whatever comes under its name later.
    ingest_exports(_lines(spark, a=[GOOD] * 9, b=["", GOOD, EXPORT_HEADER, EXPORT_HEADER], c=["?"]), scratch)
    ingest_exports(_lines(spark, b=[GOOD]), scratch)
    assert sorted(map(tuple, read_register(spark, scratch).collect())) == [
        ("a", 1, 5, 1, 1, 2, 1), ("b", 2, 4, 2, 1, 1, 0), ("c", 2, 1, 0, 0, 0, 1)]
    assert sorted(r.file_name for r in read_exports(spark, scratch).collect()) == ["a", "a", "b"]
    assert sorted((r.file_name, r.line, r.reason) for r in read_malformed(spark, scratch).collect()) == [
        ("a", "x,y", "field_count"), ("c", "?", "field_count")]


def test_a_run_that_stopped_midway_is_made_good(spark, scratch, monkeypatch):
    def stop(*_args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(export_store.F, "count_if", stop)  # after the lines are written, before the register
        with pytest.raises(RuntimeError, match="stopped"):
            ingest_exports(_lines(spark, a=[GOOD, "x"]), scratch)
    assert read_exports(spark, scratch).count() == read_malformed(spark, scratch).count() == 0
    ingest_exports(_lines(spark, a=[GOOD, "x"], b=[GOOD]), scratch)
    assert sorted(r.file_name for r in read_exports(spark, scratch).collect()) == ["a", "b"]
    assert read_malformed(spark, scratch).count() == 1
