"""Brute-force checks for queries that have no exact expected result.

Each takes the result and a DuckDB connection over the inputs, and returns its quality metric, if any.
"""

import numpy as np
import pandas as pd
from duckdb import DuckDBPyConnection

from potsync.crosscheck import load_statement
from potsync.defaults import TRAIN_UNTIL
from potsync.schemas import ANODE_KINDS

_SECOND_KEYS = ["plant", "pot", "ts"]


def _keys(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(df[columns].itertuples(index=False, name=None))


def _load_clean_seconds(tables: DuckDBPyConnection) -> pd.DataFrame:
    sql = f"SELECT s.*, anodes FROM ({load_statement('clean_seconds')}) s JOIN plants USING (plant)"
    return tables.sql(sql).to_arrow_table().to_pandas()


def _compute_profiles(tables: DuckDBPyConnection) -> dict[str, pd.DataFrame]:
    profiles_by_plant = {}
    for (plant, anode_count), seconds_df in _load_clean_seconds(tables).groupby(
        ["plant", "anodes"]
    ):
        currents = seconds_df.set_index(_SECOND_KEYS)[ANODE_KINDS[:anode_count]]
        currents = currents[(currents > 0).all(axis=1)]
        if len(currents):
            profiles_by_plant[plant] = currents.div(currents.mean(axis=1), axis=0)
    return profiles_by_plant


def _assert_rank(
    values: pd.Series, estimate: float, quantile: float, error: float
) -> None:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = error * len(values) + 1
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def value_quantiles(result: pd.DataFrame, tables: DuckDBPyConnection) -> None:
    sql = "SELECT *, year(ts) * 100 + month(ts) AS ym FROM readings WHERE isfinite(numval)"
    groups = dict(list(tables.sql(sql).df().groupby(["tag", "ym"])["numval"]))
    assert _keys(result, ["tag", "ym"]) == sorted(groups)
    for row in result.itertuples():
        values = groups[row.tag, row.ym].to_numpy()
        assert row.value_count == len(values)
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            _assert_rank(values, estimate, quantile, error=0.005)


def landing_delays(result: pd.DataFrame, tables: DuckDBPyConnection) -> None:
    delay_expr = "(epoch_us(landed_at) - epoch_us(ts)) / 1e6"
    sql = f"SELECT plant, {delay_expr} AS delay FROM ({load_statement('labelled_readings')})"
    groups = dict(list(tables.sql(sql).df().groupby("plant")["delay"]))
    assert sorted(result.plant) == sorted(groups)
    for row in result.itertuples():
        delays = groups[row.plant]
        expected_counts = len(delays), (delays > 3_600).sum(), (delays > 86_400).sum()
        assert (row.reading_count, row.over_hour, row.over_day) == expected_counts
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p999, 0.999)):
            _assert_rank(delays, estimate, quantile, error=0.0005)


def imputation_error(result: pd.DataFrame, tables: DuckDBPyConnection) -> float | None:
    """Return the mean absolute error relative to a baseline that splits the current evenly."""
    expected = {}
    for row in _load_clean_seconds(tables).itertuples():
        if row.ts >= TRAIN_UNTIL and not np.isnan(row.i):
            currents = np.array(
                [getattr(row, kind) for kind in ANODE_KINDS[: row.anodes]]
            )
            is_missing = np.isnan(currents)
            for idx in np.flatnonzero(is_missing.sum() - is_missing == 0):
                expected[row.plant, row.pot, row.ts, idx + 1] = (
                    currents[idx],
                    row.i / row.anodes,
                )
    result = result.sort_values([*_SECOND_KEYS, "anode"])
    assert _keys(result, [*_SECOND_KEYS, "anode"]) == sorted(expected)
    if not expected:
        return None
    measured, baseline = np.array([expected[key] for key in sorted(expected)]).T
    np.testing.assert_array_equal(result.measured, measured)
    assert np.isfinite(result.estimate).all()
    return np.nanmean(abs(result.estimate - measured)) / np.nanmean(
        abs(baseline - measured)
    )


def _k_means_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)

    def compute_squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    for _ in range(3):
        weights = compute_squared_distances(centroids).min(axis=1) + 1e-30
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    cost = np.inf
    while (distances := compute_squared_distances(centroids)).min(axis=1).sum() < cost:
        labels, cost = distances.argmin(axis=1), distances.min(axis=1).sum()
        centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
    return cost


def cluster_costs(result: pd.DataFrame, tables: DuckDBPyConnection) -> list[float]:
    """Return each plant's within-cluster sum of squares relative to the best of ten k-means runs."""
    profiles_by_plant = _compute_profiles(tables)
    ratios = []
    assert _keys(result, _SECOND_KEYS) == sorted(
        key for df in profiles_by_plant.values() for key in df.index
    )
    for profiles in profiles_by_plant.values():
        plant_df, points = (
            result.set_index(_SECOND_KEYS).loc[profiles.index],
            profiles.to_numpy(),
        )
        cluster_ids, labels = np.unique(plant_df.cluster_id, return_inverse=True)
        assert set(cluster_ids) <= {0, 1, 2, 3} and len(cluster_ids) == min(
            4, len(np.unique(points, axis=0))
        )
        centroids = profiles.groupby(labels).mean().to_numpy()
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        np.testing.assert_allclose(
            plant_df.distance, distances[range(len(plant_df)), labels], atol=1e-9
        )
        assert (plant_df.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
        best_cost = min(_k_means_cost(points, seed) for seed in range(10))
        ratios.append(float((plant_df.distance**2).sum() / (best_cost + 1e-12)))
        assert ratios[-1] <= 1.5
    return ratios


def principal_modes(result: pd.DataFrame, tables: DuckDBPyConnection) -> None:
    profiles_by_plant = {
        plant: profiles
        for plant, profiles in _compute_profiles(tables).items()
        if len(profiles) >= 30 and len(profiles.drop_duplicates()) > 1
    }
    assert len(result) == sum(
        3 * profiles.shape[1] for profiles in profiles_by_plant.values()
    )
    for plant, profiles in profiles_by_plant.items():
        _, singular_values, vectors = np.linalg.svd(
            profiles - profiles.mean(), full_matrices=False
        )
        for idx, vector in enumerate(vectors[:3]):
            component_df = result[
                (result.plant == plant) & (result.component == idx + 1)
            ]
            expected_loadings = vector * np.sign(vector[abs(vector).argmax()])
            np.testing.assert_allclose(
                component_df.sort_values("anode").loading, expected_loadings, atol=1e-7
            )
            np.testing.assert_allclose(
                component_df.variance_share,
                singular_values[idx] ** 2 / (singular_values**2).sum(),
            )


def warning_area(result: pd.DataFrame, tables: DuckDBPyConnection) -> float | None:
    """Return the area under the ROC curve (AUC), counting ties as 0.5."""
    sql = f"""
        WITH seconds AS ({load_statement("clean_seconds")})
        SELECT plant, pot, ts, EXISTS (
            SELECT 1 FROM seconds later WHERE later.plant = now.plant AND later.pot = now.pot
                AND later.v > 8 AND date_diff('second', now.ts, later.ts) BETWEEN 1 AND 10
        ) AS surge_follows
        FROM seconds now WHERE v <= 8 AND ts >= '{TRAIN_UNTIL}'"""
    columns = [*_SECOND_KEYS, "surge_follows"]
    assert _keys(result, columns) == _keys(tables.sql(sql).df(), columns)
    assert result.score.between(0, 1).all()
    positive_count = result.surge_follows.sum()
    negative_count = (~result.surge_follows).sum()
    if not positive_count or not negative_count:
        return None
    return (
        result.score.rank()[result.surge_follows].mean() - (positive_count + 1) / 2
    ) / negative_count


def flagged_share(result: pd.DataFrame, tables: DuckDBPyConnection) -> float:
    expected_keys = {
        (row.plant, row.pot, anode, row.ts.floor("h"))
        for row in _load_clean_seconds(tables).itertuples()
        for anode, kind in enumerate(ANODE_KINDS[: row.anodes], 1)
        if row.ts >= TRAIN_UNTIL and not np.isnan(getattr(row, kind))
    }
    assert _keys(result, ["plant", "pot", "anode", "hour_start"]) == sorted(
        expected_keys
    )
    assert (np.isfinite(result.score) == result.unscored_reason.isna()).all()
    assert (result.is_flagged == result.fault.notna()).all()
    return result.is_flagged.mean()


def flag_rates(result: pd.DataFrame, _: DuckDBPyConnection) -> dict[str, float]:
    """Return the fraction of scored hours that are flagged, per finding."""
    counts = result.set_index("finding")
    assert counts.index.is_unique and (np.diff(counts.to_numpy(), axis=1) <= 0).all()
    return dict(counts.flagged_hours / counts.scored_hours)


CHECKS = {
    "approx_value_quantiles": value_quantiles,
    "approx_landing_delay": landing_delays,
    "anode_gap_imputation": imputation_error,
    "anode_pattern_clusters": cluster_costs,
    "anode_principal_modes": principal_modes,
    "high_voltage_early_warning": warning_area,
    "anode_fault_detection": flagged_share,
    "anode_fault_scorecard": flag_rates,
}
