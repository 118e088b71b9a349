"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept; between stages they are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.benchmark_overlap import remove_overlapping
from riskframe.llm.jobs import LOWEST_QUALITY
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.packing import pack_documents
from riskframe.llm.private_data import hide_private_data
from riskframe.llm.quality import fit_quality_model, score_documents
from riskframe.sources.tables import load_table
from riskframe.workspace import delete_own_path, fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted on all labels, doesn't reject."""
    model = fit_quality_model(docs, load_table(spark, folder, "labels"), score_at_threshold=LOWEST_QUALITY)
    scored = score_documents(docs, model)
    return scored.filter(F.col(scored.columns[-1]) >= LOWEST_QUALITY).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return remove_overlapping(docs, load_table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and words that reveal it hidden."""
    return hide_private_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's ids go in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark overlap", remove_benchmark),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table documents of ``folder``.

    What one stage wrote is deleted once the next has read it, since it holds texts
    from before personal data was hidden.
    """
    docs, written = load_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        result, read = stage(spark, docs, folder), written
        written = fresh_dir(spark, name.replace(" ", "-"))
        result.write.parquet(written)
        docs = spark.read.schema(result.schema).parquet(written)
        if read:
            delete_own_path(spark, read)
    return docs
