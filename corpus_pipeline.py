"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all rows that the one before has kept. ``run`` writes
every stage's result as Parquet and reads it again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import jobs, near_duplicates, packing, personal_data, toxicity
from mercato.llm.tables import read_table
from mercato.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, width=5, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources in their target weights, each document at most once."""
    return jobs.mixed_sources(docs, 0.9, 1).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), jobs.CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
