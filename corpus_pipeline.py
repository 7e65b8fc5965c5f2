"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a table
of the same columns; the last returns the packed pieces with their token ids.
Stages are written and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import mix_sources
from tessera.llm.packing import byte_vocabulary, pack
from tessera.llm.personal_data import mask_personal_data
from tessera.llm.quality import keep_good
from tessera.llm.similarity_join import keep_one_of_each
from tessera.session import scratch_path


def reject_bad_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike prose to a tokeniser."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the names of their kinds."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the sources meet their target shares."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences of equal cost."""
    return pack(docs, byte_vocabulary())


STAGES = [
    ("quality rules", reject_bad_text),
    ("near copies", drop_near_copies),
    ("personal data", mask_private_data),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
