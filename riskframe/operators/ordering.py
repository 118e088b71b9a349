"""Global row numbering without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.workspace import work_root


def global_position(df: DataFrame, order_cols: list[str], name: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in the total order of ``order_cols``.

    The rows are range-partitioned on the order, sorted inside each partition
    and written once as a reliable checkpoint (in the session's checkpoint
    directory).  Range bounds come from sampling, so recomputing the partitioning
    could place rows differently; reading the checkpoint twice cannot.  Rows are
    numbered inside each partition, and a table of per-partition counts (one row
    per partition) gives each partition's offset.  ``order_cols`` should be a
    total order; ties are numbered in an arbitrary but valid way.  Nulls sort
    first.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    joined = ranged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return joined.withColumn(
        name, (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    ).drop("_part", "_mid", "_offset", "_first")
