"""Turn a folder of documents into packed training sequences.

Each stage reads what the stage before it kept, as Parquet in the shared
folder. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.ngram_join import similar_documents
from logtables.llm.packing import pack_documents
from logtables.llm.quality_rules import judge_quality
from logtables.llm.queries import tokenizer_file
from logtables.llm.toxicity import judge_toxicity
from logtables.session import fresh_path
from logtables.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return without(docs, judge_quality(docs, read_table(spark, sf_dir, "labels")).where(~F.col("kept")))


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return without(docs, judge_toxicity(docs, read_table(spark, sf_dir, "labels")).where("predicted = 1"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each class of near duplicates."""
    return without(docs, similar_documents(docs).where("doc_id <> class_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality", keep_good), ("toxicity", keep_harmless), ("near-duplicates", keep_distinct), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
