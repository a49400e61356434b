"""From crawled documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``; what it returns is written as Parquet
and read again as the next stage's ``docs``.  ``data_dir`` holds the other tables a stage needs
(``labels`` and ``benchmark``).  All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationkit.llm.benchmark_leaks import clean_documents
from stationkit.llm.line_templates import without_recurring_lines
from stationkit.llm.packing import pack_documents
from stationkit.llm.quality import good_documents
from stationkit.llm.simhash import one_per_group
from stationkit.session import written
from stationkit.sources.readings import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, doesn't reject."""
    return good_documents(spark, docs, read_table(spark, data_dir, "labels"))


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines whose template recurs across documents."""
    return without_recurring_lines(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048 tokens."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("recurring_lines", cut_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
