"""From raw documents to a training corpus: filter, de-duplicate, decontaminate and mix.

``run`` applies the stages in order. Each stage's result is written to the shared
checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homestead.llm import curriculum, decontaminate, line_dedup, ngram_join, quality
from homestead.session import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules, with cutoffs certified on the labels."""
    return quality.filter_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines out that repeat an earlier line of any document; all documents stay.

    Copies of whole documents stay as they are, so that the next stage can tell them from the rest.
    """
    return line_dedup.remove_repeated_lines(docs, least_left=0.2, least_words=10)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.remove_contaminated(docs, decontaminate.question_and_answer(items))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, repeated or left out as the mix asks, each with its position."""
    return curriculum.training_order(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), "documents")
    return docs
