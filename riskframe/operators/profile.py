"""Column profiles of borrower tables: summaries, missing values, quantiles.

Each profile is one global aggregation (partial aggregates per task, one small
final merge) followed by an unpivot of its single row with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.clean import MEDIAN_ACCURACY
from riskframe.schema import FEATURES

# Quantile levels reported for each feature.
QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# Columns whose values above the limit are implausible (codes 96 and 98 in
# the late-payment counts, ratios above 1), and the age floor.
LATE_COUNT_COLUMNS = ["times_30_59_days_late", "times_90_days_late", "times_60_89_days_late"]
RATIO_COLUMNS = ["revolving_utilization", "debt_ratio"]
LATE_CODE_FLOOR = 96


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _unpivot(row_df: DataFrame, names: list[str], fields: list[str], out: list[str]) -> DataFrame:
    """Turn one wide row holding ``<i>_<field>`` columns into one row per name."""
    parts = []
    for i, name in enumerate(names):
        parts.append(_sql_string(name))
        parts.extend(f"`{i}_{f}`" for f in fields)
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({', '.join(out)})"
    return row_df.selectExpr(expr)


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max per column, as doubles.

    ``count`` counts non-null values, NaN included; a NaN makes the mean,
    stddev and max NaN while min ignores it unless every value is NaN.
    stddev is null when count < 2; all statistics are null when count is 0.
    """
    cols = columns or df.columns
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{i}_count"),
            F.avg(x).alias(f"{i}_mean"),
            F.stddev_samp(x).alias(f"{i}_stddev"),
            F.min(x).alias(f"{i}_min"),
            F.max(x).alias(f"{i}_max"),
        ]
    fields = ["count", "mean", "stddev", "min", "max"]
    return _unpivot(df.agg(*aggs), cols, fields, ["column_name"] + fields)


def missing_value_counts(df: DataFrame) -> DataFrame:
    """Nulls, NaNs and implausible values per column of a typed borrower table."""
    cols = df.columns
    dtypes = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        x = F.col(c)
        is_double = dtypes[c] in ("double", "float")
        nan = F.isnan(x) if is_double else F.lit(False)
        if c == "age_years":
            odd = x < 14
        elif c in LATE_COUNT_COLUMNS:
            odd = x >= LATE_CODE_FLOOR
        elif c in RATIO_COLUMNS:
            odd = (x > 1) & ~F.isnan(x)
        else:
            odd = F.lit(False)
        aggs += [
            F.count(F.when(x.isNull(), 1)).alias(f"{i}_nulls"),
            F.count(F.when(nan, 1)).alias(f"{i}_nans"),
            F.count(F.when(odd, 1)).alias(f"{i}_out_of_range"),
        ]
    row = df.agg(*aggs)
    for i, _ in enumerate(cols):
        row = row.withColumn(f"{i}_rows", F.col("rows"))
    fields = ["rows", "nulls", "nans", "out_of_range"]
    long = _unpivot(row, cols, fields, ["column_name"] + fields)
    return long.withColumn("null_share", F.try_divide(F.col("nulls"), F.col("rows")).cast("double"))


def feature_quantiles(df: DataFrame, columns: list[str] | None = None,
                      levels: list[float] | None = None, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate quantiles per feature; each value is an observed value whose
    rank is within n / accuracy of the exact rank."""
    cols = columns or FEATURES
    lv = levels or QUANTILE_LEVELS
    level_array = F.array(*[F.lit(float(v)) for v in lv])
    row = df.agg(*[F.percentile_approx(F.col(c), level_array, accuracy).cast("array<double>").alias(f"{i}_q")
                    for i, c in enumerate(cols)])
    long = _unpivot(row, cols, ["q"], ["column_name", "values"])
    return long.select(
        "column_name",
        F.posexplode("values").alias("pos", "value"),
    ).select("column_name", F.element_at(level_array, F.col("pos") + 1).alias("level"),
             "value")


def income_by_age_band(df: DataFrame) -> DataFrame:
    """Mean income of working-age (18-60) and senior (over 60) borrowers.

    Expects ages already filled; incomes not yet filled.
    """
    age = F.col("Age")
    band: Column = F.when(age <= 60, "working").otherwise("senior")
    return (
        df.where(age > 17)
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("borrowers"),
            F.count("MonthlyIncome").alias("income_rows"),
            F.avg("MonthlyIncome").alias("mean_income"),
        )
    )
