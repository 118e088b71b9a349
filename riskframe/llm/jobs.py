"""Jobs over a folder of tables, one function each.

Every job takes (spark, folder) and works on its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.benchmark_overlap import find_overlaps
from riskframe.llm.credentials import credential_report
from riskframe.llm.near_duplicates import group_near_duplicates
from riskframe.llm.packing import pack_documents
from riskframe.llm.pieces import encode_documents
from riskframe.llm.prefix_tree import ordered_turns, prefix_tree
from riskframe.llm.private_data import private_data_report
from riskframe.llm.quality import fit_quality_model, score_documents
from riskframe.llm.spelling import count_words, group_variants, words_of
from riskframe.llm.url_reputation import Rule, judge_pages
from riskframe.llm.vector_search import integer_vectors, top_products
from riskframe.llm.warc import archive_pages, page_records, read_archives
from riskframe.sources.tables import load_table

SITE_RULES = [
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
]
#: Documents that score lower are rejected.
LOWEST_QUALITY = 0.3


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, and what the archives hold when read back."""
    return page_records(read_archives(archive_pages(spark, load_table(spark, folder, "pages"))))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the words that give it away."""
    return private_data_report(load_table(spark, folder, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized and packed into training sequences."""
    return pack_documents(load_table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by its address."""
    return judge_pages(load_table(spark, folder, "pages"), SITE_RULES)


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, linked to what they are used with."""
    return credential_report(load_table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, kept from training to measure accuracy."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text")
    labels = load_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    model = fit_quality_model(documents, labels, score_at_threshold=LOWEST_QUALITY)
    return score_documents(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= LOWEST_QUALITY).cast("int").alias("predicted"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner products."""
    vectors = integer_vectors(load_table(spark, folder, "embeddings"))
    return top_products(vectors, F.col("vec_id") % 20 == 0)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in the documents."""
    return find_overlaps(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    return group_near_duplicates(load_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as the ids of a SentencePiece model, and decoded from them: counts and digests."""
    return encode_documents(load_table(spark, folder, "documents")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """What the conversations share from their first turns on."""
    return prefix_tree(ordered_turns(load_table(spark, folder, "conversations")))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, each with the word that it is likely a misspelling of."""
    words = words_of(F.col("text")).alias("words")
    return group_variants(count_words(load_table(spark, folder, "documents").select(words)))
