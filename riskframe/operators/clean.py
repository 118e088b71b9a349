"""Renaming, class filtering and missing-value handling of borrower tables.

The cleaning rules:
  * Age: a null takes the mean of ages of 14 and over, truncated toward zero;
    recorded ages under 14 stay as they are.
  * MonthlyIncome: a null takes the mean of known incomes (zeros count), truncated.
  * Dependents: a null takes the lower median of known counts, an observed value.
  * Then every remaining null or NaN becomes 0, the label included, so a
    missing label means "no distress".

The three statistics are computed in one aggregation (no fill changes another
statistic's input) and kept as parameters of a fitted model, so the same fill
values can be applied to another table, such as a held-out test side.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import Imputer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.schema import CLEAN_COLUMNS, CLEAN_NAMES, CLEAN_TYPES, LABEL

# Ages under this are implausible and left out of the age mean.
MIN_VALID_AGE = 14

# Relative accuracy of the approximate median: rank error at most n / 10000.
MEDIAN_ACCURACY = 10000


def rename_columns(df: DataFrame) -> DataFrame:
    """Give typed-table or export-header columns their clean names.

    Order, types and rows are unchanged; unknown columns keep their names.
    """
    mapping = {c: CLEAN_NAMES[c] for c in df.columns if c in CLEAN_NAMES}
    return df.withColumnsRenamed(mapping)


def drop_index(df: DataFrame, index_col: str = "_c0") -> DataFrame:
    """Remove the export's record number."""
    return df.drop(index_col)


def _label_column(df: DataFrame) -> str:
    for name in ("serious_dlq_2yrs", "SeriousDlqin2yrs", LABEL):
        if name in df.columns:
            return name
    raise ValueError("no label column in table")


def filter_class(df: DataFrame, value: int = 1, label_col: str | None = None) -> DataFrame:
    """Rows whose label equals ``value``; a null label never matches."""
    return df.where(F.col(label_col or _label_column(df)) == F.lit(value))


def _fail_if(condition: Column, message: str, value: Column) -> Column:
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)


def valid_age_stats(df: DataFrame) -> DataFrame:
    """One row: ``age_mean``, ``rows_used``, ``age_fill`` over ages of 14 and
    over; fails naming Age when no row qualifies."""
    age = F.col("Age")
    stats = df.agg(
        F.avg(F.when(age >= MIN_VALID_AGE, age)).alias("age_mean"),
        F.count(F.when(age >= MIN_VALID_AGE, age)).alias("rows_used"),
    )
    message = "cannot compute the Age fill: no Age of 14 or over"
    return stats.select(
        _fail_if(F.col("rows_used") == 0, message, F.col("age_mean")).alias("age_mean"),
        "rows_used",
        F.col("age_mean").cast("int").alias("age_fill"),
    )


def income_stats(df: DataFrame) -> DataFrame:
    """One row: ``income_mean``, ``rows_used``, ``income_fill`` over known incomes."""
    income = F.col("MonthlyIncome")
    stats = df.agg(F.avg(income).alias("income_mean"), F.count(income).alias("rows_used"))
    message = "cannot compute the MonthlyIncome fill: every MonthlyIncome is null"
    return stats.select(
        _fail_if(F.col("rows_used") == 0, message, F.col("income_mean")).alias("income_mean"),
        "rows_used",
        F.col("income_mean").cast("int").alias("income_fill"),
    )


def lower_median(col: Column) -> Column:
    """Approximate lower median: always an observed value, rank error <= n/10000."""
    return F.percentile_approx(col, 0.5, MEDIAN_ACCURACY)


def dependents_stats(df: DataFrame) -> DataFrame:
    """One row: the lower ``median`` of known dependents and their count ``n``."""
    dep = F.col("Dependents")
    stats = df.agg(lower_median(dep).alias("median"), F.count(dep).alias("n"))
    message = "cannot compute the Dependents fill: every Dependents is null"
    return stats.select(
        _fail_if(F.col("n") == 0, message, F.col("median")).cast("int").alias("median"), "n"
    )


def _fill_statistics(df: DataFrame) -> list[Column]:
    """The three statistics behind the fills, as aggregate expressions."""
    age, income, dep = F.col("Age"), F.col("MonthlyIncome"), F.col("Dependents")
    return [
        F.avg(F.when(age >= MIN_VALID_AGE, age)).alias("age"),
        F.avg(income).alias("income"),
        lower_median(dep).alias("dependents"),
    ]


# Column each statistic fills, and the error raised when it is undefined.
_FILL_COLUMNS = {"age": "Age", "income": "MonthlyIncome", "dependents": "Dependents"}


def _undefined(column: str) -> str:
    return f"cannot compute the fill value of {column}: no qualifying value"


def fill_value_stats(df: DataFrame) -> DataFrame:
    """One row with ``age_fill``, ``income_fill`` and ``dependents_fill``,
    computed together in a single aggregation over a renamed borrower table.
    A statistic without a qualifying value fails the job naming its column."""
    stats = df.agg(*_fill_statistics(df))
    return stats.select(*[
        _fail_if(F.col(name).isNull(), _undefined(column), F.col(name).cast("int")).alias(f"{name}_fill")
        for name, column in _FILL_COLUMNS.items()
    ])


def fill_values(df: DataFrame) -> dict[str, int]:
    """The three fill values as Python ints (one aggregation, one small result).

    Raises ``ValueError`` naming the column whose statistic is undefined.
    """
    row = df.agg(*_fill_statistics(df)).first()
    for name, column in _FILL_COLUMNS.items():
        if row[name] is None:
            raise ValueError(_undefined(column))
    return {column: int(row[name]) for name, column in _FILL_COLUMNS.items()}


def impute_age(df: DataFrame, fill: int | None = None) -> DataFrame:
    """Null ages take the truncated mean of plausible ages; others unchanged."""
    if fill is None:
        fill = fill_values_of(df, "Age")
    return df.withColumn("Age", F.coalesce(F.col("Age"), F.lit(fill).cast("int")))


def impute_income(df: DataFrame, fill: int | None = None) -> DataFrame:
    """Null incomes take the truncated mean of known incomes; zeros stay."""
    if fill is None:
        fill = fill_values_of(df, "MonthlyIncome")
    return df.withColumn("MonthlyIncome", F.coalesce(F.col("MonthlyIncome"), F.lit(fill).cast("int")))


def impute_dependents(df: DataFrame, fill: int | None = None) -> DataFrame:
    """Null dependents counts take the lower median of known counts."""
    if fill is None:
        fill = fill_values_of(df, "Dependents")
    return df.withColumn("Dependents", F.coalesce(F.col("Dependents"), F.lit(fill).cast("int")))


def fill_values_of(df: DataFrame, column: str) -> int:
    """One fill value, computed with only the aggregation it needs."""
    if column == "Age":
        row = valid_age_stats(df).select("age_fill").first()
    elif column == "MonthlyIncome":
        row = income_stats(df).select("income_fill").first()
    elif column == "Dependents":
        row = dependents_stats(df).select("median").first()
    else:
        raise ValueError(f"no fill rule for {column}")
    return int(row[0])


def fill_zero(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every null or NaN in the label and feature columns becomes 0."""
    cols = {c for c in (columns or CLEAN_COLUMNS) if c in df.columns}

    def zeroed(c: str) -> Column:
        if CLEAN_TYPES.get(c) == "double":
            return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c)
        return F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c)

    return df.select(*[zeroed(c) if c in cols else F.col(c) for c in df.columns])


def impute_mean_all(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add a mean-filled ``<name>_imputed`` copy of each label and feature column.

    Null and NaN count as missing.  Int columns stay int and take the mean
    truncated toward zero.  An all-missing column raises ``ValueError``.
    """
    cols = [c for c in (columns or CLEAN_COLUMNS) if c in df.columns]
    checks = df.agg(
        *[F.count(F.when(~F.isnan(F.col(c).cast("double")), 1)).alias(c) for c in cols]
    ).first()
    empty = [c for c in cols if checks[c] == 0]
    if empty:
        raise ValueError(f"cannot impute {', '.join(empty)}: every value is missing")
    imputer = Imputer(strategy="mean", inputCols=cols, outputCols=[f"{c}_imputed" for c in cols])
    return imputer.fit(df).transform(df)


class _CleanerParams(Params):
    nullLabel = Param(Params._dummy(), "nullLabel", "what to do with a null label: 'zero' or 'drop'",
                      typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(nullLabel="zero")


class BorrowerCleaner(Estimator, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of the cleaning step over a table with clean column names.

    ``fit`` runs one aggregation for the three fill values; the fitted
    ``BorrowerCleanerModel`` applies them and the zero fill as one projection.
    """

    @keyword_only
    def __init__(self, *, nullLabel: str = "zero") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BorrowerCleanerModel":
        data = drop_null_labels(dataset) if self.getOrDefault(self.nullLabel) == "drop" else dataset
        values = fill_values(data)
        model = BorrowerCleanerModel(
            ageFill=values["Age"], incomeFill=values["MonthlyIncome"], dependentsFill=values["Dependents"],
            nullLabel=self.getOrDefault(self.nullLabel),
        )
        return model


class BorrowerCleanerModel(Model, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted fill values, then turns remaining nulls and NaNs into 0."""

    ageFill = Param(Params._dummy(), "ageFill", "fill for null Age", typeConverter=TypeConverters.toInt)
    incomeFill = Param(Params._dummy(), "incomeFill", "fill for null MonthlyIncome", typeConverter=TypeConverters.toInt)
    dependentsFill = Param(Params._dummy(), "dependentsFill", "fill for null Dependents",
                           typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, ageFill: int = 0, incomeFill: int = 0, dependentsFill: int = 0,
                 nullLabel: str = "zero") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def fills(self) -> dict[str, int]:
        return {
            "Age": self.getOrDefault(self.ageFill),
            "MonthlyIncome": self.getOrDefault(self.incomeFill),
            "Dependents": self.getOrDefault(self.dependentsFill),
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        data = drop_null_labels(dataset) if self.getOrDefault(self.nullLabel) == "drop" else dataset
        fills = self.fills()
        data = impute_age(data, fills["Age"])
        data = impute_income(data, fills["MonthlyIncome"])
        data = impute_dependents(data, fills["Dependents"])
        return fill_zero(data)


def drop_null_labels(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


def clean_borrowers(df: DataFrame, null_label: str = "zero") -> DataFrame:
    """Rename, impute age, income and dependents, then zero-fill what remains.

    ``null_label='zero'`` keeps every row; ``'drop'`` removes rows with a null
    label before everything, statistics included.
    """
    if null_label not in ("zero", "drop"):
        raise ValueError("null_label must be 'zero' or 'drop'")
    renamed = rename_columns(df)
    return BorrowerCleaner(nullLabel=null_label).fit(renamed).transform(renamed)

