"""A text corpus made ready for training, stage by stage.

Each stage takes the documents that the one before it wrote and returns those it
keeps; the last returns their tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from comarca.llm import byte_pairs, decontamination, exact_dedup, language, simhash
from comarca.llm.queries import table
from comarca.session import shared_root


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, language.fit_on_documents(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the folder's benchmark table."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_rank_file())
    return byte_pairs.encode_texts(docs, ranks, drop=["text"])


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, keep_stages: bool = False) -> DataFrame:
    """Apply all stages to the folder's documents, each written below the shared folder and read again.

    What a stage wrote is removed once the next one is written, so that at most
    two copies of the corpus are stored; ``keep_stages`` keeps them all.
    """
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs, read = table(spark, sf_dir, "documents"), None
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if read and not keep_stages:
            written = spark._jvm.org.apache.hadoop.fs.Path(read)
            written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(written, True)
        read = path
    return docs
