"""From raw documents to a tokenised training mixture, in stages.

Each stage takes the documents that the one before it kept.  Results are written as
Parquet between stages, so a failed stage starts from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import byte_bpe, line_quality, mixing, near_duplicates, secret_scan
from marketlens.llm.tables import keyed, read, store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return line_quality.keep_good(keyed(docs))  # the keys serve the stages up to the mixing


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live secrets in the texts."""
    return secret_scan.mask_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mixed(docs)


def tokenising(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids to the documents."""
    return byte_bpe.tokenised(docs, byte_bpe.ranks_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("secret masking", secret_masking),
    ("source mixing", source_mixing),
    ("tokenising", tokenising),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the last result is not yet written."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
