"""Model monitoring: feature drift and calibration.

Population stability index (PSI) compares how a feature is spread over bins
in a reference table (the training data) and in a current table (incoming
applications):

    PSI = sum over bins of (current share - reference share) * ln(current share / reference share)

Bins are cut at approximate quantiles of the reference; shares are floored at
a small value so an empty bin stays finite.  Each side is one aggregation over
(feature, bin); only the cut points (features x bins numbers) and the per-bin
shares are small tables.

Calibration compares predicted probabilities with observed outcomes in fixed
probability bands, one aggregation per scored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Floor of a bin's share in the PSI, so empty bins contribute a finite amount.
PSI_SHARE_FLOOR = 1e-4


def _stack(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("kv")).select("kv.column_name", "kv.value").where(F.col("value").isNotNull())


def quantile_cuts(reference: DataFrame, features: list[str], bins: int = 10,
                  accuracy: int = 10000) -> dict[str, list[float]]:
    """Distinct inner cut points per feature at the reference's quantiles."""
    levels = [i / bins for i in range(1, bins)]
    row = reference.agg(*[
        F.percentile_approx(F.col(f).cast("double"), levels, accuracy).alias(f) for f in features
    ]).first()
    return {f: sorted({float(v) for v in (row[f] or [])}) for f in features}


def bin_of(value: Column, column_name: Column, cuts: dict[str, list[float]]) -> Column:
    """Bin index of a value: the number of cut points strictly below it."""
    out = F.lit(None).cast("int")
    for name, points in cuts.items():
        in_bin = (F.size(F.filter(F.array(*[F.lit(p) for p in points]), lambda c: c < value))
                  if points else F.lit(0))
        out = F.when(column_name == name, in_bin).otherwise(out)
    return out


def _shares(df: DataFrame, features: list[str], cuts: dict[str, list[float]], name: str) -> DataFrame:
    stacked = _stack(df, features)
    counts = stacked.groupBy("column_name", bin_of(F.col("value"), F.col("column_name"), cuts).alias("bin")) \
        .agg(F.count(F.lit(1)).alias(f"{name}_rows"))
    total = Window.partitionBy("column_name")
    return counts.withColumn(f"{name}_share", F.col(f"{name}_rows") / F.sum(f"{name}_rows").over(total))


def population_stability(reference: DataFrame, current: DataFrame, features: list[str],
                         bins: int = 10) -> DataFrame:
    """PSI per feature: column_name, bins (non-empty bins on either side),
    reference_rows, current_rows, psi."""
    cuts = quantile_cuts(reference, features, bins)
    ref = _shares(reference, features, cuts, "reference")
    cur = _shares(current, features, cuts, "current")
    joined = ref.join(cur, ["column_name", "bin"], "full_outer")
    p = F.greatest(F.coalesce(F.col("current_share"), F.lit(0.0)), F.lit(PSI_SHARE_FLOOR))
    q = F.greatest(F.coalesce(F.col("reference_share"), F.lit(0.0)), F.lit(PSI_SHARE_FLOOR))
    return joined.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("bins"),
        F.coalesce(F.sum("reference_rows"), F.lit(0)).cast("bigint").alias("reference_rows"),
        F.coalesce(F.sum("current_rows"), F.lit(0)).cast("bigint").alias("current_rows"),
        F.sum((p - q) * F.log(p / q)).alias("psi"),
    )


def calibration_table(scored: DataFrame, models: dict[str, str], label_col: str = "Target",
                      bands: int = 10) -> DataFrame:
    """Per model and probability band [i/bands, (i+1)/bands): rows, mean
    predicted probability and observed rate of label 1."""
    stacked = scored.select(
        F.col(label_col).alias("_y"),
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("model"), F.col(col).alias("p")) for name, col in models.items()
        ])).alias("s"),
    ).select("s.model", "s.p", "_y")
    band = F.least(F.floor(F.col("p") * bands), F.lit(bands - 1)).cast("int")
    return stacked.groupBy("model", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean_probability"),
        F.avg((F.col("_y") == 1).cast("double")).alias("observed_rate"),
    ).select("model", "band", (F.col("band") / bands).alias("lower"), ((F.col("band") + 1) / bands).alias("upper"),
             "rows", "mean_probability", "observed_rate")
