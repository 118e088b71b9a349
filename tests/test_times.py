"""Record time text and UTC dates do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from riskframe.functions.times import parse_record_time, record_time_text, utc_date


def _render(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 2026-11-01 05:30 UTC is 01:30 in New York during the daylight-saving fold.
        df = spark.createDataFrame([(1_793_511_000_000_000,), (1_767_921_840_000_000,)], "micros bigint")
        ts = F.timestamp_micros("micros")
        return [(r.text, r.day) for r in df.select(record_time_text(ts).alias("text"),
                                                   utc_date(ts).alias("day")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_same_text_in_every_session_zone(spark):
    utc = _render(spark, "UTC")
    assert utc == [("Sun Nov 01 05:30:00 UTC 2026", dt.date(2026, 11, 1)),
                   ("Fri Jan 09 01:24:00 UTC 2026", dt.date(2026, 1, 9))]
    for zone in ("America/New_York", "Asia/Kolkata", "Pacific/Kiritimati"):
        assert _render(spark, zone) == utc


def test_text_parses_back_to_the_instant(spark):
    df = spark.createDataFrame([("Sun Nov 01 05:30:00 UTC 2026",), ("Sun Nov 01 06:30:00 CET 2026",),
                                ("Wed Jul 01 07:00:00 CEST 2026",), ("Wed Jul 01 07:00:00 PST 2026",)], "t string")
    got = [r.i for r in df.select(F.unix_micros(parse_record_time(F.col("t"))).alias("i")).collect()]
    assert got[0] == got[1] == 1_793_511_000_000_000
    assert got[2] == 1_782_882_000_000_000
    assert got[3] is None
