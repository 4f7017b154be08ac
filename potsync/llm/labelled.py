"""Holdout splitting and sampling of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, size, xxhash64

from potsync.llm.frames import text_bytes
from potsync.llm.ragged import flatten_arrays

FOLDS = 5


def held_out() -> Column:
    """Return whether a row is in the 20% evaluation holdout. False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``text``, ``label``) rows, excluding the holdout set.

    Ids are sampled by hash, so the result is independent of row order. Labels other than 0 and 1,
    null ids and ids with conflicting labels are ignored. If an id has multiple texts, the
    lexicographically smallest is used.
    """
    label = col(label_col).cast("double")
    sampled_labels_df = (
        labels.filter(col("doc_id").isNotNull() & ~held_out() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .filter(col("label").isin(0, 1))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_bytes().cast("string").alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", col("label").cast("int"))
        .distinct()
    )


def collect_sample(sample_df: DataFrame, *array_cols: str) -> list[np.ndarray]:
    """Collect a training sample's labels, per-row array lengths and flattened array columns.

    Rows are sorted by text hash and label so that training is reproducible.
    """
    keys = [
        xxhash64("text").alias("digest"),
        "label",
        size(array_cols[0]).alias("length"),
    ]
    table = sample_df.select(*keys, *array_cols).toArrow()
    table = table.sort_by([("digest", "ascending"), ("label", "ascending")])
    return [
        table["label"].to_numpy(),
        table["length"].to_numpy(),
        *flatten_arrays(table, *array_cols),
    ]
