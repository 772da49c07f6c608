"""Cleans the documents table and packs it into training windows.

Each stage takes the session, the documents left by the one before it and the
tables' folder. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrykm.llm.byte_repeats import remove_repeated_passages
from carrykm.llm.jobs import rank_file
from carrykm.llm.packing import pack_documents
from carrykm.llm.quality_rules import keep_good_documents
from carrykm.llm.secret_scan import redact_secrets
from carrykm.llm.simhash import keep_one_of_near_copies
from carrykm.session import scratch_path
from carrykm.sources.tables import read_table


def counted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with n_chars to match its texts, and the columns of ``docs``."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail the word rules or their language's perplexity band go."""
    return keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return keep_one_of_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of 35 words or more that occur more than once are cut out of the
    texts; the layout of the rest stays. Every document stays."""
    cut = remove_repeated_passages(docs.withColumn("has_text", F.col("text").isNotNull()), whole_rows=True)
    joined = cut.select("row.*", F.when(F.col("row.has_text"), F.col("kept").cast("string")).alias("text"))
    return counted(joined, docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Credentials are replaced by their kind in brackets."""
    return counted(redact_secrets(docs), docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts become token ids in training windows."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table. Each one's result is written to
    the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
