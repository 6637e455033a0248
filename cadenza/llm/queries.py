"""Runnable jobs over a folder of stored tables, each ``(spark, root) -> DataFrame``.

Jobs on tokens read ``byte_bpe_50k.json`` or ``byte_bpe_50k.tiktoken`` from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.byte_bpe import read_ranks, round_trip_report
from cadenza.llm.decontaminate import contamination_report
from cadenza.llm.fuzzy_fingerprints import fingerprint_report
from cadenza.llm.hard_negatives import mine_hard_negatives
from cadenza.llm.language_id import language_predictions
from cadenza.llm.near_duplicates import near_duplicate_groups
from cadenza.llm.packing import pack_documents
from cadenza.llm.secret_scan import secret_report
from cadenza.llm.token_files import read_token_files, write_token_files
from cadenza.llm.tokens import read_tokenizer, with_checksums
from cadenza.llm.vectors import fixed_vectors
from cadenza.llm.warc import archive_report
from cadenza.llm.whitening import whiten
from cadenza.session import fresh_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def default_tokenizer() -> bytes:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secret_report(_table(spark, root, "documents"))


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and sum up what the files hold."""
    path = fresh_path(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), path, default_tokenizer())
    return with_checksums(read_token_files(spark, path))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens."""
    packed = pack_documents(_table(spark, root, "documents"), default_tokenizer(), checksums=True)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, percent=85)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fuzzy fingerprints of all documents, compared with an edited text and the next document."""
    return fingerprint_report(_table(spark, root, "documents"))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    return contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a label."""
    return language_predictions(_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and read them back through their index."""
    return archive_report(_table(spark, root, "pages"), fresh_path(spark, "archives"))


def mine_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding among all others.

    Labels are noisy here: every seventh row counts as one of the next label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = fixed_vectors(_table(spark, root, "embeddings"), "embedding", 256)
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight main components, with a variance of 1 along each."""
    whitened = whiten(fixed_vectors(_table(spark, root, "embeddings"), "embedding", 1024, 100_000))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document by a rank file, and what they decode to."""
    return round_trip_report(_table(spark, root, "documents"), read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
