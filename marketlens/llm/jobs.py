"""Corpus jobs as functions of a session and the folder that holds the corpus tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import byte_bpe, lexical_search, licences, line_crf, line_quality, mixing, near_duplicates as near, pseudonyms, repeated_passages
from marketlens.llm import secret_scan, vector_duplicates as vectors, wavelet_tokens, whitening
from marketlens.llm.tables import read
from marketlens.session import new_run_dir

#: Session setting with the secret key of the pseudonyms.
PSEUDONYM_KEY = "marketlens.pseudonym.key"


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near.near_duplicates(read(spark, root, "documents"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal numbers and dates replaced by linked pseudonyms.

    Without a key in the session each call draws its own, so nobody can reverse the
    pseudonyms, but those of two calls don't match.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(16)
    return pseudonyms.pseudonymise(read(spark, root, "documents"), key)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Line-frequency and length rules for every document."""
    return line_quality.judged(read(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return byte_bpe.token_digests(read(spark, root, "documents"), byte_bpe.ranks_file())


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return vectors.vector_duplicates(read(spark, root, "embeddings"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mixture of sources takes from every document."""
    return mixing.mixture_report(read(spark, root, "documents"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.licence_scan(read(spark, root, "documents"))


def secret_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, told apart by who holds the same value."""
    return secret_scan.secret_report(read(spark, root, "documents"))


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages that recur."""
    return repeated_passages.passage_digests(read(spark, root, "documents"))


def line_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learned quality of every document."""
    return line_crf.quality_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    return lexical_search.ranked(read(spark, root, "documents"), read(spark, root, "benchmark"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the strongest uncorrelated components."""
    return whitening.whitened(read(spark, root, "embeddings"))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of all documents as searchable shards, and return what the files hold for each document."""
    path = new_run_dir(spark, "llm/token_shards")
    wavelet_tokens.write_shards(read(spark, root, "documents"), wavelet_tokens.tokenizer_file(), path)
    return wavelet_tokens.document_checksums(wavelet_tokens.read_shards(spark, path))
