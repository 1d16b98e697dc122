"""Cleaning a text corpus for training, as stages that each read what the one before kept.

Toxic documents go first, then those of poor quality; one document of each group of
near-duplicates stays; documents that hold benchmark passages go; the rest is packed into training
sequences. Every stage is a function of (spark, docs, folder of tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.decontamination import without_leaks
from orderlens.llm.near_duplicates import one_of_each
from orderlens.llm.packing import training_sequences
from orderlens.llm.quality import of_good_quality
from orderlens.llm.tables import stored
from orderlens.llm.toxicity import without_toxic

STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_leaks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
