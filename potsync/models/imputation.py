"""Imputation of an anode's current from the pot's other sensors in the same second.

The baseline is the median of the four nearest anodes, which tracks the waves that travel through a
pot. A ridge regression corrects it using the neighbouring currents and the *balance*: the line
current minus the sum of all other anodes. The balance is accurate when every sensor works and far
off otherwise, so it is only used within a plausible range.

Features are built from a few shifts of the seconds-by-anodes matrix, so tasks compute them in NumPy
and defer exploding to one row per anode until it is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from potsync.operators.reshape import clean_seconds, with_anode_count
from potsync.schemas import ANODE_KINDS, DOUBLE, INT, POT_KEYS, TEXT, TIME, build_schema

_ESTIMATE_SCHEMA = build_schema(
    plant=TEXT, pot=INT, ts=TIME, anode=INT, measured=DOUBLE, estimate=DOUBLE
)

# Currents within this fraction of the neighbour median are considered normal.
_NORMAL_BALANCE_LIMIT = 0.15
# The balance gets a separate weight in each of these ranges, relative to the neighbour median.
_BALANCE_RANGES = [
    (-1 - _NORMAL_BALANCE_LIMIT, -_NORMAL_BALANCE_LIMIT),
    (-_NORMAL_BALANCE_LIMIT, _NORMAL_BALANCE_LIMIT),
    (_NORMAL_BALANCE_LIMIT, 1.0),
]
_NEIGHBOUR_DISTANCES = [1, 2, 3]
_FEATURE_COUNT = len(_BALANCE_RANGES) + len(_NEIGHBOUR_DISTANCES)
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class _Examples:
    """Parallel arrays with one entry per (row, anode) where all other anodes are non-null."""

    row: np.ndarray
    position: np.ndarray
    measured: np.ndarray
    nearby: np.ndarray
    features: np.ndarray


def fit(wide_df: DataFrame, plants: DataFrame) -> np.ndarray:
    """Fit ridge weights from normal equations summed over all rows. Empty input gives zeros."""

    def sum_normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((_FEATURE_COUNT, _FEATURE_COUNT + 1))
        for _, examples in _iter_examples(batches):
            has_target = ~np.isnan(examples.measured)
            target = np.clip(
                _relative_excess(examples.measured, examples.nearby), -1, 1
            )
            sums += (
                examples.features[has_target].T
                @ np.column_stack([examples.features, target])[has_target]
            )
        yield pd.DataFrame({"term": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = _prepare_seconds(wide_df, plants).mapInPandas(
        sum_normal_equations, build_schema(term=INT, part=DOUBLE)
    )
    totals = np.zeros((_FEATURE_COUNT, _FEATURE_COUNT + 1))
    for term, total in partial_sums.groupBy("term").sum("part").collect():
        totals.flat[term] = total
    return np.linalg.solve(
        totals[:, :-1] + _RIDGE_PENALTY * np.eye(_FEATURE_COUNT), totals[:, -1]
    )


def estimate(wide_df: DataFrame, plants: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``(plant, pot, ts, anode, measured, estimate)``; ``measured`` is not a model input."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, examples in _iter_examples(batches):
            with np.errstate(over="ignore"):
                predictions = examples.nearby * (1 + examples.features @ weights)
            yield pdf[[*POT_KEYS, "ts"]].take(examples.row).assign(
                anode=examples.position + 1,
                measured=examples.measured,
                estimate=np.where(
                    np.isfinite(predictions), predictions, examples.nearby
                ),
            )

    return _prepare_seconds(wide_df, plants).mapInPandas(predict, _ESTIMATE_SCHEMA)


def _prepare_seconds(wide_df: DataFrame, plants: DataFrame) -> DataFrame:
    cleaned_df = clean_seconds(wide_df, [*ANODE_KINDS, "i"])
    return with_anode_count(cleaned_df.where(isnotnull("i")), plants)


def _iter_examples(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[pd.DataFrame, _Examples]]:
    for batch in batches:
        for anode_count, pdf in batch.groupby("anodes"):
            currents = pdf[ANODE_KINDS[:anode_count]].to_numpy(dtype=float)
            with np.errstate(over="ignore", invalid="ignore"):
                examples = _build_examples(currents, pdf[["i"]].to_numpy())
            yield pdf, examples


def _build_examples(currents: np.ndarray, line_current: np.ndarray) -> _Examples:
    off_diagonal = 1 - np.eye(currents.shape[1])
    is_valid = np.isnan(currents) @ off_diagonal == 0
    balance = (line_current - np.nan_to_num(currents) @ off_diagonal)[is_valid]
    left, right = (
        [np.roll(currents, side * n, 1)[is_valid] for n in _NEIGHBOUR_DISTANCES]
        for side in (1, -1)
    )
    baseline = (np.sort([*left[:2], *right[:2]], axis=0)[1:3] / 2).sum(axis=0)

    def excess_in_range(amps: np.ndarray, low: float, high: float) -> np.ndarray:
        excess = _relative_excess(amps, baseline)
        return np.where((low < excess) & (excess <= high), excess, 0.0)

    features = [
        *(excess_in_range(balance, low, high) for low, high in _BALANCE_RANGES),
        *(
            excess_in_range(
                a / 2 + b / 2, -_NORMAL_BALANCE_LIMIT, _NORMAL_BALANCE_LIMIT
            )
            for a, b in zip(left, right)
        ),
    ]
    return _Examples(
        *np.nonzero(is_valid), currents[is_valid], baseline, np.column_stack(features)
    )


def _relative_excess(amps: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return the relative deviation from ``baseline``, or zero where it is not positive."""
    return np.divide(amps, baseline, out=np.ones_like(amps), where=baseline > 0) - 1
