"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, written as Parquet in between, so that
a lost executor costs at most a stage's own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewatch.llm.columns import keep_rows
from tapewatch.llm.leaks import drop_leaking
from tapewatch.llm.lines import remove_boilerplate
from tapewatch.llm.near import group_near_duplicates
from tapewatch.llm.packing import pack, rank_file, token_pieces
from tapewatch.llm.quality import judge_quality
from tapewatch.session import new_output_dir
from tapewatch.tables import table_path

#: Training data keeps one of the documents that share this percentage of their shingles.
NEAR_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_rows(docs, judge_quality(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    return remove_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_rows(docs, group_near_duplicates(docs, NEAR_PERCENT))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document, and where it goes in the training sequences."""
    return pack(token_pieces(docs, rank_file()))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
