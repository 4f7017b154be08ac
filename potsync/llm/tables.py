"""Helpers for reading corpus tables from a data directory and locating tokenizer vocabularies."""

import os

from pyspark.sql import DataFrame, SparkSession

from potsync.paths import StoragePath
from potsync.sources.tables import table_location


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_location(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single-file corpus to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if StoragePath(spark, table_location(data_dir, "documents")).is_file():
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def read_labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the documents and labels used to train classifiers."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return docs, labels


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)
