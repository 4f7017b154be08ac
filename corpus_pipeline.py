"""Turns raw documents into packed training sequences: filter, deduplicate, pack.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from potsync.llm import stages
from potsync.llm.frames import store
from potsync.llm.tables import read_documents
from potsync.session import open_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality_rules", stages.drop_low_quality),
    ("simhash_dedup", stages.drop_near_duplicates),
    ("suffix_dedup", stages.cut_repeated_passages),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed segments.

    Each stage's output is materialized as Parquet in the shared directory and read back by the
    next stage, so losing an executor only requires recomputing part of one stage.
    """
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    with open_session("corpus-pipeline") as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
