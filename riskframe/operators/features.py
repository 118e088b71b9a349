"""Feature packing and label indexing."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.schema import FEATURES, LABEL


def feature_assembler(output_col: str = "features") -> VectorAssembler:
    """The ten features packed into one vector in fixed order; a null is an error."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol=output_col, handleInvalid="error")


def label_indexer(order: str = "frequencyDesc", output_col: str = "label") -> StringIndexer:
    """Integer label to class index.

    ``frequencyDesc`` gives the most frequent value 0.0 (ties by text);
    ``alphabetAsc`` makes the index equal the label for 0/1 labels, so 1.0
    always means distress.
    """
    return StringIndexer(inputCol=LABEL, outputCol=output_col, stringOrderType=order, handleInvalid="error")


def assemble_features(df: DataFrame, keep: tuple[str, ...] = ("row_id", LABEL)) -> DataFrame:
    """``features``: array of the ten features as doubles, in vector order.

    A null feature fails the job instead of skipping the row.
    """
    any_null = F.lit(False)
    for f in FEATURES:
        any_null = any_null | F.col(f).isNull()
    packed = F.array(*[F.col(f).cast("double") for f in FEATURES])
    checked = F.when(any_null, F.raise_error(F.lit("a feature is null; clean the table before packing it"))
                     ).otherwise(packed)
    return df.select(*[c for c in keep if c in df.columns], checked.alias("features"))


def index_label(df: DataFrame, order: str = "frequencyDesc") -> DataFrame:
    """Add ``label``: the rank of the row's Target by frequency, from 0.0.

    The indexer's fit is one count per distinct label value.
    """
    return label_indexer(order).fit(df).transform(df)
