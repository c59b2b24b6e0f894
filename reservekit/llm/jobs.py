"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservekit.llm import centroids, decontamination, exact_dedup, html_text, line_crf, line_dedup, near_duplicates
from reservekit.llm import personal_data, quality_rules, repeated_spans, secret_scan, source_mixing, token_alignment
from reservekit.sources.book import read_table


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repetition counts and the verdict of the quality rules."""
    measured = quality_rules.measure_repetition(read_table(spark, folder, "documents"), keep=["doc_id"])
    return measured.select(
        "*", quality_rules.base_failed().alias("base_failed"), quality_rules.passes_quality().alias("kept")
    )


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a quality score learnt from the labelled ones."""
    return line_crf.held_out_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per document and item."""
    found = decontamination.benchmark_overlaps(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.drop("doc_key")


def repeated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what stays of it once strings of 100 bytes seen earlier are removed."""
    return repeated_spans.repeat_digests(read_table(spark, folder, "documents"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of passwords, keys and random strings."""
    return secret_scan.secret_digests(read_table(spark, folder, "documents"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    return source_mixing.words_taken(read_table(spark, folder, "documents"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of personal data and of terms that disclose it."""
    return personal_data.personal_data_digests(read_table(spark, folder, "documents"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extracted_pages(read_table(spark, folder, "pages"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat earlier ones, with counts of lines and removed lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.deduplicate_lines(docs).select("doc_id", "n_lines", "n_removed", F.col("text").alias("kept_text"))


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how its tokens by two public tokenizers correspond."""
    return token_alignment.token_alignment(read_table(spark, folder, "documents"))


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with an equal text."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster and how well the clusters fit."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
