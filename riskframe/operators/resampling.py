"""Is one model really better than another, or only on these rows?

The test rows are drawn anew many times, and both models' areas under the ROC
curve are compared on each resample.  A row's number of copies in a resample is a
Poisson number with mean 1, as in drawing with replacement from many rows.  Each
row gets its own from a hash, so no task needs to see the others, the result is
repeatable, and both models meet the same resamples.

Rows that both models score alike are drawn together: the sum of m such numbers
is a Poisson number with mean m.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose copies in all resamples are held at once.
ROWS_AT_ONCE = 500


def _wins(batches: Iterator[pd.DataFrame], resamples: int) -> Iterator[pd.DataFrame]:
    """Within sorted rows and for each resample: positives, negatives, and pairs with the negative in front."""
    part, sums = TaskContext.get().partitionId(), {}
    for batch in batches:
        for way, rows in batch.groupby("way"):
            negatives, positives, won = sums.setdefault(way, np.zeros((3, resamples)))
            for start in range(0, len(rows), ROWS_AT_ONCE):
                some = rows.iloc[start: start + ROWS_AT_ONCE]
                copies = np.stack([
                    np.random.Generator(np.random.Philox(key=seed % 2**64)).poisson(n, resamples)
                    for seed, n in zip(some["seed"].tolist(), some["n"].tolist(), strict=True)
                ]).astype(float)
                positive = some["positive"].to_numpy()[:, None]
                in_front = negatives + np.cumsum(np.where(positive, 0, copies), axis=0)
                won += np.where(positive, copies * in_front, 0).sum(axis=0)
                positives += np.where(positive, copies, 0).sum(axis=0)
                negatives[:] = in_front[-1]
    for way, (negatives, positives, won) in sums.items():
        yield pd.DataFrame({
            "way": way, "part": part, "resample": np.arange(resamples),
            "negatives": negatives, "positives": positives, "won": won})


def auc_gain_bounds(
    scored: DataFrame, old: str, new: str, label: str, resamples: int = 2000, middle: float = 0.95,
) -> tuple[float | None, float | None]:
    """Bounds of the ``middle`` share of AUC(``new``) - AUC(``old``) over resamples of ``scored``.

    Resamples without both classes don't count; if none has them, both bounds are None.
    """
    positive = F.coalesce(F.col(label) == 1, F.lit(False))
    alike = scored.groupBy(F.col(old).alias("old"), F.col(new).alias("new"), positive.alias("positive")).agg(
        F.count("*").alias("n")).withColumn("seed", F.xxhash64("old", "new", "positive"))
    # A tie counts half: the mean of putting the negatives first and the positives first.
    ways = F.array(*[
        F.struct(F.lit(way).alias("way"), F.col(score).alias("score"), tie.alias("tie"))
        for way, (score, tie) in enumerate((s, t) for s in ("old", "new") for t in (F.col("positive"), ~F.col("positive")))
    ])
    order = ["way", "score", "tie", "seed"]
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = (
        alike.select("positive", "n", "seed", F.inline(ways)).repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .mapInPandas(lambda batches: _wins(batches, resamples),
                     "way int, part int, resample int, negatives double, positives double, won double")
    )
    earlier = Window.partitionBy("way", "resample").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    areas = (
        sums.withColumn("in_front", F.coalesce(F.sum("negatives").over(earlier), F.lit(0.0)))
        .groupBy("resample", "way").agg(
            F.sum(F.col("won") + F.col("positives") * F.col("in_front")).alias("won"),
            (F.sum("positives") * F.sum("negatives")).alias("pairs"))
        .where("pairs > 0")
    )
    gain = F.sum(F.when(F.col("way") >= 2, F.col("won")).otherwise(-F.col("won")) / F.col("pairs")) / 2
    outside = (1 - middle) / 2
    bounds = areas.groupBy("resample").agg(gain.alias("gain")).agg(
        F.percentile("gain", F.array(F.lit(outside), F.lit(1 - outside)))).first()[0]
    return tuple(bounds) if bounds else (None, None)
