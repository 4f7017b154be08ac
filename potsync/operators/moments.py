"""Covariances between the columns of wide rows, without exploding to a row per pair of values."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from potsync.schemas import DOUBLE, INT, LONG, build_schema

_COLUMN_STATS = ["mean", "moment", "min", "max"]
_PARTIAL_SCHEMA = build_schema(
    a=INT,
    b=INT,
    n=LONG,
    co_moment=DOUBLE,
    **{f"{stat}_{side}": DOUBLE for side in "ab" for stat in _COLUMN_STATS},
)


def compute_pairwise_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute centred second moments per group and pair of column indices ``a <= b``.

    Each pair uses the ``n`` rows in which both columns are present. ``co_moment`` is the sum of
    the products of their deviations, and ``moment_a`` and ``moment_b`` are the sums of squared
    deviations. ``varies_a`` and ``varies_b`` are exact checks for more than one distinct value
    in those rows.

    Each task computes partial aggregates per group using matrix products. These are merged
    around their combined mean, which avoids the precision loss of raw sums of squares.
    """
    keys, columns = list(keys), list(columns)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, _PairSums] = {}
        for batch in batches:
            for key, group in batch.groupby(keys, sort=False)[columns]:
                if key not in sums:
                    sums[key] = _PairSums(
                        centre=np.nan_to_num(group.quantile(0.5).to_numpy())
                    )
                sums[key].add(group.to_numpy(dtype=float))
        for key, group_sums in sums.items():
            yield group_sums.moments().assign(**dict(zip(keys, key)))

    n = col("n")
    pair_window = Window.partitionBy(*keys, "a", "b")

    def subtract_combined_mean(mean: Column) -> Column:
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    shift_a = col("shift_a")
    shift_b = col("shift_b")
    return (
        df.select(*keys, *columns)
        .sortWithinPartitions(*keys)
        .mapInPandas(
            aggregate_partition,
            StructType([*_PARTIAL_SCHEMA, *(df.schema[key] for key in keys)]),
        )
        .withColumns(
            {
                f"shift_{side}": subtract_combined_mean(col(f"mean_{side}"))
                for side in "ab"
            }
        )
        .groupBy(*keys, "a", "b")
        .agg(
            F.sum(n).alias("n"),
            F.sum(col("co_moment") + n * shift_a * shift_b).alias("co_moment"),
            F.sum(col("moment_a") + n * shift_a * shift_a).alias("moment_a"),
            F.sum(col("moment_b") + n * shift_b * shift_b).alias("moment_b"),
            (F.min("min_a") < F.max("max_a")).alias("varies_a"),
            (F.min("min_b") < F.max("max_b")).alias("varies_b"),
        )
    )


class _PairSums:
    """Running sums around a fixed centre. Entry ``[a, b]`` covers column a where b is present."""

    def __init__(self, centre: np.ndarray):
        shape = (len(centre), len(centre))
        self._centre = centre
        self._counts, self._sums, self._squares, self._products = np.zeros((4, *shape))
        self._least = np.full(shape, np.inf)
        self._greatest = np.full(shape, -np.inf)

    def add(self, values: np.ndarray) -> None:
        present = ~np.isnan(values)
        weights = present.astype(float)
        centred = np.where(present, values - self._centre, 0.0)
        self._counts += weights.T @ weights
        self._sums += centred.T @ weights
        self._squares += (centred * centred).T @ weights
        self._products += centred.T @ centred
        # Min and max are only used to detect whether a column varies, so skip updates once it does.
        is_constant = (self._counts > 0) & (self._least >= self._greatest)
        for b in np.flatnonzero(is_constant.any(axis=0)):
            rows_with_b = values[present[:, b]]
            batch_min = np.fmin.reduce(rows_with_b, initial=np.inf)
            batch_max = np.fmax.reduce(rows_with_b, initial=-np.inf)
            self._least[:, b] = np.minimum(self._least[:, b], batch_min)
            self._greatest[:, b] = np.maximum(self._greatest[:, b], batch_max)

    def moments(self) -> pd.DataFrame:
        offsets = self._sums / np.maximum(self._counts, 1)
        stats = {
            "mean": self._centre[:, None] + offsets,
            "moment": np.maximum(self._squares - self._sums * offsets, 0.0),
            "min": self._least,
            "max": self._greatest,
        }
        a, b = np.nonzero(np.triu(self._counts))
        return pd.DataFrame(
            {
                "a": a,
                "b": b,
                "n": self._counts[a, b].astype(np.int64),
                "co_moment": (self._products - self._sums * offsets.T)[a, b],
                **{f"{name}_a": matrix[a, b] for name, matrix in stats.items()},
                **{f"{name}_b": matrix[b, a] for name, matrix in stats.items()},
            }
        )
