"""The corpus operators over a folder of input tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.llm import (
    audit, bpe, credentials, decontaminate, exact, pseudonyms, quality, repeats, search, shards, simhash, token_counts, urls,
)
from cellar.llm.common import table

#: Used where the session names no key in ``cellar.pseudonym.key``; anyone who has it can restore the values.
OPEN_KEY = "replace this key"


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=4, max_bits=4)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced."""
    key = spark.conf.get("cellar.pseudonym.key", OPEN_KEY)
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), key.encode())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return urls.filter_urls(table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return bpe.token_digests(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat a passage of an earlier one."""
    return repeats.repeated_bytes(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return credentials.find_secrets(table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every group of equal texts."""
    return exact.exact_duplicates(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return shards.balanced_shards(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def best_documents_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every benchmark item by the terms they share."""
    return search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether they fit a context of 1,024."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, step by step in all 120 orders."""
    failed = audit.failed_filters(table(spark, folder, "documents"))
    return audit.filter_steps(audit.count_failures(failed, table(spark, folder, "labels")))
