"""As-of join: for each row, the latest row of another table at or before its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of the stretches of time that one task looks at for one key.
STRETCH_SECONDS = 86_400


def with_latest_before(rows: DataFrame, others: DataFrame, key: str, time: str, others_time: str, tie: str,
                       stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """``rows`` that have one with column ``latest``: of ``others`` with the same ``key``, the row with the
    greatest ``others_time`` that isn't after ``time``, ties to the greater ``tie``.

    Time is cut into stretches, and both tables are walked through in order within one
    stretch of one key.  What stretches before it ended with is found from one row per
    key and stretch.  So no task holds all rows of a frequent key, and rows are never
    paired up.  Rows without a key or time match nothing.
    """
    def stretch(at: str) -> Column:
        return F.floor(F.unix_micros(at) / (stretch_seconds * 1_000_000))

    latest = F.struct(others_time, tie, *[c for c in others.columns if c not in (others_time, tie)])
    events = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("key"), stretch(time).alias("stretch"), F.col(time).alias("at"), F.struct(*rows.columns).alias("row"),
    ).unionByName(others.where(F.col(key).isNotNull() & F.col(others_time).isNotNull()).select(
        F.col(key).alias("key"), stretch(others_time).alias("stretch"), F.col(others_time).alias("at"),
        F.col(tie).alias("tie"), latest.alias("other"),
    ), allowMissingColumns=True)
    in_order = Window.partitionBy("key", "stretch").orderBy("at", F.col("row").isNotNull(), "tie")
    within = events.withColumn("found", F.last("other", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(F.col("row").isNotNull())
    before = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("key", "stretch").agg(F.max("other").alias("last")).select(
        "key", "stretch", F.last("last", ignorenulls=True).over(before).alias("carried"))
    return within.join(carried, ["key", "stretch"]).select(
        "row.*", F.coalesce("found", "carried").alias("latest")).where(F.col("latest").isNotNull())
