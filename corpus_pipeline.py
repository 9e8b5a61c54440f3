"""Prepare a training corpus: good texts in known languages, without near copies or benchmark items, encoded.

Each stage takes the documents that the stage before it kept, and a folder with the other tables.  All but
the last return the columns of the documents; the last returns the documents as piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rowforge.llm import decontamination, language, pieces, quality, similar
from rowforge.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts of poor quality."""
    return quality.keep_good(docs, quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that are like none of the languages."""
    return language.keep_identified(docs, language.train(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return similar.keep_one_of_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return decontamination.keep_clean(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece ids."""
    return pieces.encode(docs, pieces.PieceCoder.load(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark", drop_benchmark_items),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
