"""Jobs over the borrower tables of a data folder.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected unless a job must write before it answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import clean as cleaning
from riskframe.operators import diff, evaluate, features, profile, regression_fills, sampling, synthetic
from riskframe.plans import training
from riskframe.plans.model_registry import holdout_sides
from riskframe.schema import CLEAN_COLUMNS, FEATURES, TABLE_COLUMNS
from riskframe.sources import export_store
from riskframe.sources.borrower_csv import malformed_lines, read_borrower_lines
from riskframe.sources.csv_sink import read_csv
from riskframe.sources.csv_sink import write_csv as write_csv_file
from riskframe.sources.tables import load_table
from riskframe.workspace import fresh_dir, materialize


def _borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "borrowers")


def _renamed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.rename_columns(_borrowers(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_borrowers(_borrowers(spark, folder))


def mean_valid_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age over ages of 14 and over, its row count and the truncated fill."""
    return cleaning.valid_age_stats(_renamed(spark, folder))


def mean_income(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of known monthly incomes (zeros count), its row count and the fill."""
    return cleaning.income_stats(_renamed(spark, folder))


def median_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Lower median of known dependents counts and how many are known."""
    return cleaning.dependents_stats(_renamed(spark, folder))


def cleaning_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """The three fill values of the cleaning step from one aggregation."""
    return cleaning.fill_value_stats(_renamed(spark, folder))


def impute_age(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with null ages filled; implausible recorded ages kept."""
    return cleaning.impute_age(_renamed(spark, folder))


def impute_income(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with null incomes filled."""
    return cleaning.impute_income(_renamed(spark, folder))


def impute_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with null dependents counts filled."""
    return cleaning.impute_dependents(_renamed(spark, folder))


def fill_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with every null or NaN set to zero, the label included."""
    return cleaning.fill_zero(_renamed(spark, folder))


def impute_from_features(spark: SparkSession, folder: str) -> DataFrame:
    """Missing features predicted from each borrower's other features."""
    return regression_fills.fill_from_features(
        cleaning.rename_columns(load_table(spark, folder, "borrowers")), keep=["row_id"])


def impute_mean_all(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers plus a mean-filled copy of the label and every feature."""
    return cleaning.impute_mean_all(_renamed(spark, folder))


def clean_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned training table: same rows, clean names, no nulls."""
    return _clean(spark, folder)


def income_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean income of working-age and senior borrowers after the age fill."""
    return profile.income_by_age_band(cleaning.impute_age(_renamed(spark, folder)))


def profile_clean_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the cleaned table, one row per column."""
    return profile.profile_columns(_clean(spark, folder), CLEAN_COLUMNS)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers under their clean column names."""
    return _renamed(spark, folder)


def filter_class(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers labelled distressed."""
    return cleaning.filter_class(_borrowers(spark, folder), 1)


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation of the typed table with the rows read from the export."""
    a = _borrowers(spark, folder).drop("row_id")
    b = cleaning.drop_index(read_borrower_lines(load_table(spark, folder, "borrower_lines")))
    return diff.table_diff(a, b)


def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaNs and implausible values per column before cleaning."""
    return profile.missing_value_counts(_borrowers(spark, folder).select(*TABLE_COLUMNS))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics per numeric column of the renamed table."""
    return profile.profile_columns(_renamed(spark, folder).drop("row_id"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cleaned features packed in vector order."""
    return features.assemble_features(_clean(spark, folder))


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    """Row ids and cleaned labels; a missing label is 0, whatever the other columns hold."""
    return cleaning.fill_zero(_renamed(spark, folder).select("row_id", "Target"))


def index_label(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned label as a class index by frequency."""
    return features.index_label(_labels(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts of the cleaned table and the replication factor."""
    return sampling.class_balance(_labels(spark, folder))


def upsample_minority(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table with distressed rows repeated k more times."""
    return sampling.upsample_minority(_clean(spark, folder))


def synthesize_distressed(spark: SparkSession, folder: str) -> DataFrame:
    """New distressed borrowers between similar real ones, as many as rebalancing would repeat."""
    clean = _clean(spark, folder)
    distressed = materialize(clean.where("Target = 1").select("row_id", *FEATURES), "distressed")
    return synthetic.synthesize_between(distressed, sampling.replication_factor(clean))


def rebalanced_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean age and mean income per class after rebalancing."""
    balanced = sampling.upsample_minority(_clean(spark, folder))
    return balanced.groupBy("Target").agg(
        F.count(F.lit(1)).alias("borrowers"),
        F.avg("Age").alias("mean_age"),
        F.avg("MonthlyIncome").alias("mean_income"),
    )


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """The side of every distinct row_id under the seeded hash split."""
    return sampling.assign_sides(_borrowers(spark, folder))


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per side and label under the holdout protocol."""
    train, test, _, _ = holdout_sides(_borrowers(spark, folder))
    both = train.select(F.lit("train").alias("side"), "Target").unionByName(
        test.select(F.lit("test").alias("side"), "Target"))
    return both.groupBy("side", "Target").agg(F.count(F.lit(1)).alias("rows"))


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of each cleaned feature."""
    return profile.feature_quantiles(_clean(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of each cleaned feature used alone as a distress score."""
    return evaluate.feature_auc(_clean(spark, folder), FEATURES)


def read_borrowers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The export lines read under the fixed schema: the typed rows kept, with
    the line id as row key."""
    return read_borrower_lines(load_table(spark, folder, "borrower_lines"), keep=("line_id",))


def drop_index(spark: SparkSession, folder: str) -> DataFrame:
    """The rows read from the export without their record number."""
    return cleaning.drop_index(read_borrowers_csv(spark, folder))


def malformed_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines the reader drops, with the reason and first bad field."""
    return malformed_lines(load_table(spark, folder, "borrower_lines"))


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers exported as CSV, one file per task, and read back under their schema."""
    borrowers = _borrowers(spark, folder)
    target = fresh_dir(spark, "export") + ".csv"
    write_csv_file(borrowers, target)
    return read_csv(spark, target, borrowers.schema)


def prepare_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The whole preparation job from the export lines to one published file."""
    target = fresh_dir(spark, "training-set") + ".csv"
    return training.prepare_training_set(load_table(spark, folder, "borrower_lines"), target)


def ingest_exports(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Export files added to one lasting table in two runs, each file once; returns the register of loaded files.

    The first run has the file whose name comes first, the second all files.
    ``table_path`` is by default a new table.
    """
    table_path = table_path or fresh_dir(spark, "exports")
    lines = load_table(spark, folder, "borrower_lines")
    first_name = lines.agg(F.min("file_name")).first()[0]
    export_store.ingest_exports(lines.where(F.col("file_name") == F.lit(first_name)), table_path)
    export_store.ingest_exports(lines, table_path)
    return export_store.read_register(spark, table_path)
