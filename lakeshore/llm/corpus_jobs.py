"""Corpus jobs over the ``documents``, ``benchmark`` and ``pages`` tables of a folder.

Each function takes ``(spark, data_dir)``, runs one operator with its production
parameters over the whole table, and returns one compact row per document, piece
or page. The operators themselves give more: texts, spans, token ids, archive files.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontaminate, exact_dedup, language_id, lm_scoring, near_dedup, packing, quality, repeats, simhash, token_counts, warc
from lakeshore.sources.tables import read_table


def copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    found = exact_dedup.exact_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their runs of five words."""
    return near_dedup.near_copies(read_table(spark, data_dir, "documents"), width=5, percent=75)


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), width=3, radius=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item."""
    found = decontaminate.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model learnt from four fifths of them."""
    return lm_scoring.language_model_scores(read_table(spark, data_dir, "documents"), held_out=language_id.fold("doc_id", 5) == 1)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), packing.tokenizer_file("byte_bpe_50k.json"), limit=1024, end_id=2)
    return packing.pack(pieces, limit=1024)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and which ones exceed 4096."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), packing.tokenizer_file("piece_bpe_32k.model"), limit=4096)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.fold("doc_id", 4) == 2
    found = language_id.identify_languages(docs, language_id.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of every document: toxic (0), poor (1) or good (2).

    Documents that are likelier than not to be more than toxic are selected."""
    docs = read_table(spark, data_dir, "documents")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    ratings = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return quality.grade_documents(docs, quality.learn_grades(docs, ratings, grades=3), at_least=1)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC files, and what these files hold."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    found = warc.archive_pages(read_table(spark, data_dir, "pages"), date, min_bytes=0)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without byte strings of 400 that occur elsewhere."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"), window=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
