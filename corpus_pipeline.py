"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir); its result is written as Parquet
and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.llm import exactdedup, jobs, pii, quality, simhash
from termweave.llm.storage import stored
from termweave.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(model) >= jobs.QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exactdedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, radius=4, words=4)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data and secrets give way to surrogates."""
    return pii.replace_personal_data(docs, jobs.SURROGATE_KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences."""
    return jobs.pack_table(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("personal data", replace_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
