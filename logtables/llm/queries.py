"""The operators applied to a folder of tables, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm import byte_bpe, language_id, license_scan, ngram_join, packing, quality_rules, token_counts, topk_search, toxicity, vector_codes, vector_dedup, warc
from logtables.session import fresh_path
from logtables.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and a keep-or-reject verdict for each document."""
    judged = quality_rules.judge_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def section_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages written to WARC archives and read back, one row for each capture."""
    path = fresh_path(spark, "warc")
    warc.write_archives(read_table(spark, tables, "pages"), path)
    captures = warc.read_captures(spark, path, with_payload=False).select(
        F.nullif(F.regexp_extract("metadata.fields", r"capture-id: (\S*)", 1), F.lit("")).cast("long").alias("page_id"),
        "answer.*",
    )
    stored = captures.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("_stored"))
    return captures.join(stored, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("_stored").alias("refers_to")
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_table(spark, tables, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of each document."""
    found = language_id.identify_languages(read_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices of each document."""
    return license_scan.scan_licenses(read_table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of each document."""
    judged = toxicity.judge_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return judged.select("doc_id", "held_out", "score", "predicted")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest rows for every fiftieth embedding."""
    return topk_search.top_k(read_table(spark, tables, "embeddings"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of each document and its number of links."""
    return ngram_join.similar_documents(read_table(spark, tables, "documents"))


def distinct_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding's near-duplicate component and its number of links."""
    return vector_dedup.similar_vectors(read_table(spark, tables, "embeddings"))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """A four-byte code for each embedding, with its error."""
    return vector_codes.code_vectors(read_table(spark, tables, "embeddings"))
