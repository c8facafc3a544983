"""Named queries of the text operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillgrid.llm import (
    bpe, exact_dedup, imatch, jaccard_join, license_scan, packing, pii, quality, secret_scan, substring_dedup, warc_archive, whitening,
)
from chillgrid.llm.common import work_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    found = bpe.encode_and_decode(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return found.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a new archive and read back."""
    pages = _table(spark, data_dir, "pages")
    folder = work_folder(pages, "warc_archive")
    warc_archive.write_archive(pages, folder)
    return warc_archive.archive_report(spark, folder)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document and whether it stays."""
    docs = _table(spark, data_dir, "documents")
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").alias("id"), "text")
    return exact_dedup.exact_groups(rows).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned once per distinct text."""
    docs = _table(spark, data_dir, "documents")
    return secret_scan.secret_report(docs, work_folder(docs, "secret_ledger"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by four-word shingle similarity of at least 0.85."""
    return jaccard_join.jaccard_groups(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.pii_report(_table(spark, data_dir, "documents"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited version and their likeness."""
    return imatch.edit_report(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every usable embedding."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 20-word passages that stand earlier."""
    found = substring_dedup.without_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
