"""Each operator as a ready-made query over a folder with `documents.parquet` and its side tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.corpus import in_fold
from saldo.llm.decontamination import build_contamination_report
from saldo.llm.language_id import fit_languages, identify_languages
from saldo.llm.licenses import scan_licenses
from saldo.llm.ngrams.model import NgramModel
from saldo.llm.quality import score_quality
from saldo.llm.secret_scan import BASE_RULES, REPORT_RULES, ScanCache
from saldo.llm.simhash import find_near_duplicate_groups
from saldo.llm.stages import (
    CLASSIFIER_HOLDOUT,
    pack_sequences,
    train_quality_model,
    read_documents,
    read_table,
)

# (fold, number of folds) selecting the document ids held out from language model training.
LANGUAGE_MODEL_HOLDOUT = (2, 7)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or with substituted values."""
    return build_contamination_report(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model, scores = NgramModel.train(read_documents(spark, folder), ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.sharding.frequencies.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known licenses detected in each document and whether it consists only of license text."""
    licenses = F.array_distinct("matches.license")
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        F.size(licenses).alias("n_licenses"),
        F.array_join(licenses, ",").alias("licenses"),
        F.array_contains("matches.scope", "text").alias("is_license_text"),
        "digest",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained on 80% of the labels."""
    docs = read_documents(spark, folder)
    return score_quality(docs, train_quality_model(spark, docs, folder)).select(
        "doc_id", in_fold(*CLASSIFIER_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_sequences(spark, read_documents(spark, folder), folder).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a checksum for the three base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    findings = ScanCache.scratch(spark, REPORT_RULES).scan(
        read_documents(spark, folder)
    )
    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the language labels of 80% of the corpus."""
    docs = read_documents(spark, folder)
    held_out = in_fold(*CLASSIFIER_HOLDOUT)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
