"""Find the day on which a feature changed most.

Every day splits the rows into earlier and later ones.  Its balance is the number
of pairs (earlier, later) whose later value is greater, minus those whose later
value is smaller.  Within either side such pairs cancel out, so the balance is also
the sum, over the later rows, of how many of *all* rows are smaller less how many
are greater.  That needs each value's rank only, never the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.workspace import materialize

#: Holds every int and every ratio of an application without rounding.
VALUE_TYPE = "decimal(38,18)"


def change_days(rows: DataFrame, day: str, features: list[str]) -> DataFrame:
    """One row per feature: the first day of the change, its size and how likely chance explains it.

    ``shift`` runs from -1 (all later values are smaller) to 1.  With fewer than two
    days there are no rows.  ``rows`` has a day and a value for each feature in every row.
    """
    spark = rows.sparkSession
    values = F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f).cast(VALUE_TYPE).alias("value")) for f in features])
    counts = rows.select(F.col(day).alias("day"), F.inline(values)).groupBy("column_name", "value", "day").agg(
        F.count("*").alias("n"))
    # Ranks are counted within ranges of values.  These come from a sample, so they are written down once.
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        counts.repartitionByRange(ranges, "column_name", "value").withColumn("part", F.spark_partition_id()),
        "ranked-values")
    feature, before = Window.partitionBy("column_name"), (Window.unboundedPreceding, -1)
    parts = ranged.groupBy("column_name", "part").agg(F.sum("n").alias("in_part")).select(
        "column_name", "part", F.sum("in_part").over(feature).alias("total"),
        F.coalesce(F.sum("in_part").over(feature.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("smaller_parts"))
    part = Window.partitionBy("column_name", "part")
    up_to = F.col("smaller_parts") + F.sum("n").over(part.orderBy("value"))  # equal values included
    equal = F.sum("n").over(Window.partitionBy("column_name", "part", "value"))
    # At most one row per feature and range.
    ranked = ranged.join(F.broadcast(parts), ["column_name", "part"]).withColumn(
        "smaller_less_greater", up_to * 2 - equal - F.col("total"))
    days = ranked.groupBy("column_name", "day", "total").agg(
        F.sum("n").alias("n"), F.sum(F.col("smaller_less_greater").cast("decimal(27,0)") * F.col("n").cast("decimal(10,0)")).alias("part"))
    since = feature.orderBy(F.desc("day"))
    splits = days.select(
        "column_name", "day", "total", F.sum("n").over(since).alias("rows_since"),
        F.sum("part").over(since).cast("double").alias("balance"),
    ).where(F.col("rows_since") < F.col("total"))
    largest = feature.orderBy(F.desc(F.abs("balance")), "day")
    total = F.col("total").cast("double")
    chance = 2 * F.exp(-6 * F.pow("balance", F.lit(2)) / (F.pow(total, F.lit(3)) + F.pow(total, F.lit(2))))
    return splits.withColumn("place", F.row_number().over(largest)).where("place = 1").select(
        "column_name", F.col("day").alias("change_day"), (F.col("total") - F.col("rows_since")).alias("rows_before"),
        "rows_since", (F.col("balance") / ((total - F.col("rows_since")) * F.col("rows_since"))).alias("shift"),
        F.least(F.lit(1.0), chance).alias("p_value"))
