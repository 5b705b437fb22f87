"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. All but the last return documents with
their columns unchanged; the last one returns where each piece of a document is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm.decontaminate import drop_contaminated
from lakeshore.llm.exact_dedup import drop_exact_copies
from lakeshore.llm.language_id import in_languages, learn_languages
from lakeshore.llm.near_dedup import drop_near_copies
from lakeshore.llm.packing import pack, token_pieces, tokenizer_file
from lakeshore.llm.tables import WorkTables
from lakeshore.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without a single letter are in none."""
    return in_languages(docs, learn_languages(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares three quarters of its runs of five words."""
    return drop_near_copies(docs, width=5, percent=75)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=10)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents in sequences of 1024 tokens."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), limit=1024, end_id=2), limit=1024)


STAGES = [
    ("language_id", identified),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result written before the next stage."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name)
    return docs
