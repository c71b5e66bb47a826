"""Pipeline stages that turn raw documents into training sequences, using the production parameters.

Each stage takes a Spark session, the previous stage's output, and the folder of auxiliary tables.
Rows are evaluated on their own full text, so null ids and duplicate rows need no special handling.
Every stage but the last preserves the input columns, whatever their names. Empty input gives empty
output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from saldo.llm.additive_model import AdditiveModel
from saldo.llm.corpus import in_fold
from saldo.llm.decontamination import decontaminate
from saldo.llm.packing import pack_documents
from saldo.llm.quality import fit_quality_model, filter_by_quality
from saldo.llm.secret_scan import ScanCache
from saldo.llm.simhash import drop_near_duplicates
from saldo.sources import files

# The ids held out from classifier training, as (fold index, number of folds).
CLASSIFIER_HOLDOUT = (0, 5)
TOKENIZER_FILENAME = "byte_bpe_50k.json"

_SINGLE_TASK_MAX_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents. A single small file would run as one task, so it is repartitioned across all cores."""
    docs = read_table(spark, folder, "documents")
    filesystem, path = files.resolve_path(spark, f"{folder}/documents.parquet")
    status = filesystem.getFileStatus(path)
    if status.isFile() and status.getLen() < _SINGLE_TASK_MAX_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> AdditiveModel:
    """Train the quality classifier on the `labels` table, excluding the holdout fold."""
    return fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~in_fold(*CLASSIFIER_HOLDOUT))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents the classifier rejects. Null text is scored as empty; without labels, all rows are kept."""
    return filter_by_quality(docs, train_quality_model(spark, docs, folder))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row per SimHash group, the one with the smallest id. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(
    spark: SparkSession, docs: DataFrame, folder: str, ledger: str | None = None
) -> DataFrame:
    """Redact secrets, keeping every row. Pass a persistent cache folder as `ledger` for incremental reruns."""
    return (ScanCache(spark, ledger) if ledger else ScanCache.scratch(spark)).redact(
        docs
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and pack the chunks into 1024-token sequences. Null text yields only the EOS token."""
    return pack_documents(
        docs, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILENAME}"
    )
