"""Runnable corpus jobs: each takes a SparkSession and the folder of corpus tables.

The folder holds ``documents.parquet`` (``doc_id``, ``text`` and more),
``labels.parquet``, ``benchmark.parquet`` and ``conversations.parquet``. Every
job reads the whole table it works on and returns a DataFrame. Jobs that use a
public tokenizer find its file in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from goldleaf.llm import (
    collocations, conversations, decontamination, near_duplicates, packing, quality, repeated_text, secrets, sharding, storage,
    token_codes, toxicity)


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of passwords, access keys and other secrets in each document."""
    return secrets.scan_secrets(_read(spark, source_dir, "documents")).drop("redacted")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score of each document, from a model fitted to the labelled ones."""
    return toxicity.classify_documents(_read(spark, source_dir, "documents"), _read(spark, source_dir, "labels"))


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each conversation that isn't a snapshot of a longer one, as training text."""
    return conversations.format_conversations(_read(spark, source_dir, "conversations"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list each document's place there, read back."""
    docs = _read(spark, source_dir, "documents")
    path = storage.new_path(docs, "token-files")
    token_codes.write_token_files(docs, path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_codes.read_documents(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, none of which crosses documents."""
    docs = _read(spark, source_dir, "documents")
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end_id=1, with_ids=False)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents in shards of at most 64 MiB of text and list each one's shard, read back."""
    docs = _read(spark, source_dir, "documents")
    path = storage.new_path(docs, "shards")
    sharding.write_shards(docs, path)
    return sharding.read_shards(spark, path).select("doc_id", "n_bytes", "shard")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that documents contain, nearly or exactly."""
    return decontamination.find_leaks(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is left without passages that earlier documents have."""
    return repeated_text.remove_repeated_text(_read(spark, source_dir, "documents")).drop("kept")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the line rules keep it."""
    return quality.measure_quality(_read(spark, source_dir, "documents")).drop("kept_text")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of nearly equal texts that each document belongs to, named by its smallest id."""
    return near_duplicates.group_near_duplicates(_read(spark, source_dir, "documents"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find_collocations(_read(spark, source_dir, "documents"))
