"""K-means clustering of anode current profiles, fitted for all plants at once.

Each plant gets several runs, initialized with k-means++ and refined with Lloyd's algorithm on all
of its rows. The lowest-cost run is kept. A single table scan updates every run of every plant,
whereas MLlib's k-means would need a separate scan for each.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, log, max_by, min_by, pmod, xxhash64

from potsync.models.features import compute_current_profiles
from potsync.schemas import (
    ANODE_KINDS,
    DOUBLE,
    DOUBLES,
    INT,
    LONG,
    POT_KEYS,
    TEXT,
    TIME,
    build_schema,
)
from potsync.session import materialize

# Centroids keyed by (plant, run number).
CentroidsByRun = Mapping[tuple[str, int], np.ndarray]

_ASSIGNMENT_SCHEMA = build_schema(
    plant=TEXT, pot=INT, ts=TIME, cluster_id=INT, distance=DOUBLE
)
_CANDIDATE_SCHEMA = build_schema(plant=TEXT, run=INT, wait=DOUBLE, profile=DOUBLES)
_TRANSITION_SCHEMA = build_schema(
    plant=TEXT,
    run=INT,
    label=INT,
    origin=INT,
    n=LONG,
    total=DOUBLES,
    cost=DOUBLE,
    misfit=DOUBLE,
    worst=DOUBLES,
)

_NUM_RUNS = 12
_RANDOM_RESOLUTION = 2**53

# Profile values are close to 1, so a squared distance below this is floating-point error.
_SQUARED_DISTANCE_EPSILON = 1e-22


def cluster_profiles(
    wide_df: DataFrame,
    plants: DataFrame,
    k: int = 4,
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """Return ``(plant, pot, ts, cluster_id, distance)``, with the distance to the cluster mean.

    A run converges when at most a ``tolerance`` fraction of its plant's rows would change cluster.
    Raises ``RuntimeError`` if any run has not converged after ``max_passes``.
    """
    profiles = materialize(compute_current_profiles(wide_df, plants), "profiles")
    best_runs = _fit_kmeans(
        profiles, _init_centroids(profiles, k), tolerance, max_passes
    )

    def assign_clusters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for plant, pdf, features in _iter_plant_batches(batches):
            centroids, means = best_runs[plant]
            labels = _squared_distances(features, centroids).argmin(axis=1)
            distances = np.linalg.norm(features - means[labels], axis=1)
            yield pdf[[*POT_KEYS, "ts"]].assign(cluster_id=labels, distance=distances)

    return profiles.mapInPandas(assign_clusters, _ASSIGNMENT_SCHEMA)


def _init_centroids(profiles: DataFrame, k: int) -> CentroidsByRun:
    """Run k-means++: each pass samples one centroid per run, weighted by squared distance."""
    centroids: CentroidsByRun = {}
    for step in range(k):
        sampled = _sample_candidates(profiles, centroids, step).collect()
        centroids = {
            row[:2]: np.array([*centroids.get(row[:2], ()), row.profile])
            for row in sampled
        }
    return centroids


def _sample_candidates(
    profiles: DataFrame, centroids: CentroidsByRun, step: int
) -> DataFrame:
    """Draw one weighted sample per run by minimizing an exponential key / squared distance."""
    hashes = (
        pmod(xxhash64(*POT_KEYS, "ts", lit([step, n])), lit(_RANDOM_RESOLUTION))
        for n in range(_NUM_RUNS)
    )
    key_cols = {
        f"wait{run}": -log((h + 1) / _RANDOM_RESOLUTION) for run, h in enumerate(hashes)
    }

    def sample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for plant, pdf, features in _iter_plant_batches(batches):
            samples = []
            for run in range(_NUM_RUNS):
                sampling_keys = pdf[f"wait{run}"].to_numpy()
                if centroids:
                    costs = _squared_distances(features, centroids[plant, run]).min(
                        axis=1
                    )
                    sampling_keys = sampling_keys / (costs + _SQUARED_DISTANCE_EPSILON)
                samples.append(
                    (plant, run, sampling_keys.min(), features[sampling_keys.argmin()])
                )
            yield pd.DataFrame(samples, columns=_CANDIDATE_SCHEMA.names)

    candidates = profiles.withColumns(key_cols).mapInPandas(
        sample_batches, _CANDIDATE_SCHEMA
    )
    return candidates.groupBy("plant", "run").agg(
        min_by("profile", "wait").alias("profile")
    )


def _fit_kmeans(
    profiles: DataFrame,
    initial_centroids: CentroidsByRun,
    tolerance: float,
    max_passes: int,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the centroids and cluster means of the lowest-cost run for each plant."""
    results, centroids, means = [], initial_centroids, initial_centroids
    for iteration in range(max_passes + 1):
        if not means:
            break
        transitions_by_run = defaultdict(list)
        for transition in _aggregate_transitions(profiles, means, centroids).collect():
            transitions_by_run[transition.plant, transition.run].append(transition)
        active_means = {}
        for run, transitions in transitions_by_run.items():
            next_means, converged = _update_centroids(
                means[run], transitions, tolerance
            )
            # Ignore convergence on the first pass: the initial centroids are not cluster means.
            if converged and iteration:
                results.append(
                    (sum(t.cost for t in transitions), run, centroids[run], means[run])
                )
            else:
                active_means[run] = next_means
        centroids, means = means, active_means
    if means:
        unconverged = ", ".join(sorted({plant for plant, _ in means}))
        raise RuntimeError(
            f"the clusters of {unconverged} did not settle in {max_passes} passes"
        )
    by_cost_desc = sorted(results, key=lambda result: result[:2], reverse=True)
    return {
        plant: (centroids, means) for _, (plant, _), centroids, means in by_cost_desc
    }


def _aggregate_transitions(
    profiles: DataFrame, centroids: CentroidsByRun, prev_centroids: CentroidsByRun
) -> DataFrame:
    """Aggregate by cluster transition (``origin`` to ``label``), at most k * k rows per run."""

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for plant, _, features in _iter_plant_batches(batches):
            transitions = [
                (*run, *transition)
                for run in centroids
                if run[0] == plant
                for transition in _compute_run_transitions(
                    features, centroids[run], prev_centroids[run]
                )
            ]
            if transitions:
                yield pd.DataFrame(transitions, columns=_TRANSITION_SCHEMA.names)

    total = array(
        *(F.sum(get("total", position)) for position in range(len(ANODE_KINDS)))
    )
    return (
        profiles.select("plant", *ANODE_KINDS)
        .mapInPandas(aggregate_batches, _TRANSITION_SCHEMA)
        .groupBy("plant", "run", "label", "origin")
        .agg(
            F.sum("n").alias("n"),
            total.alias("total"),
            F.sum("cost").alias("cost"),
            F.max("misfit").alias("misfit"),
            max_by("worst", "misfit").alias("worst"),
        )
    )


def _compute_run_transitions(
    features: np.ndarray, centroids: np.ndarray, prev_centroids: np.ndarray
) -> Iterator[tuple]:
    distances = _squared_distances(features, centroids)
    labels = distances.argmin(axis=1)
    costs = distances.min(axis=1)
    transition_ids = labels * len(centroids) + _squared_distances(
        features, prev_centroids
    ).argmin(axis=1)
    for transition_id in np.unique(transition_ids).tolist():
        indices = np.flatnonzero(transition_ids == transition_id)
        farthest = indices[costs[indices].argmax()]
        sums = len(indices), features[indices].sum(axis=0), costs[indices].sum()
        yield *divmod(transition_id, len(centroids)), *sums, costs[farthest], features[
            farthest
        ]


def _update_centroids(
    centroids: np.ndarray, transitions: Sequence[Row], tolerance: float
) -> tuple[np.ndarray, bool]:
    """Return one run's updated centroids and whether it has converged.

    An empty cluster is reinitialized with the profile farthest from its centroid. The run has
    converged if at most a ``tolerance`` fraction of rows changed cluster and none moved into a
    previously empty cluster.
    """
    counts = np.zeros(len(centroids))
    totals = np.zeros_like(centroids)
    for transition in transitions:
        counts[transition.label] += transition.n
        totals[transition.label] += transition.total
    means = np.where(
        counts[:, None] > 0, totals / np.maximum(counts, 1)[:, None], centroids
    )

    outlier = max(transitions, key=lambda t: t.misfit)
    if not counts.all() and outlier.misfit > _SQUARED_DISTANCE_EPSILON:
        means[counts.argmin()] = outlier.worst
        return means, False
    reassigned_count = sum(t.n for t in transitions if t.label != t.origin)
    has_new_cluster = np.count_nonzero(counts) > len({t.origin for t in transitions})
    return means, reassigned_count <= tolerance * counts.sum() and not has_new_cluster


def _iter_plant_batches(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[str, pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for plant, pdf in batch.groupby("plant", sort=False):
            yield plant, pdf, _to_feature_matrix(pdf)


def _to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.nan_to_num(pdf[ANODE_KINDS].to_numpy(dtype=float))


def _squared_distances(features: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    differences = (features - centroid for centroid in centroids)
    return np.column_stack([np.einsum("ij,ij->i", diff, diff) for diff in differences])
