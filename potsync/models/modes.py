"""Principal component analysis (PCA) of each plant's anode current distribution."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from potsync.models.features import compute_current_profiles
from potsync.operators.moments import compute_pairwise_moments
from potsync.schemas import ANODE_KINDS, DOUBLE, INT, TEXT, build_schema

_COMPONENT_SCHEMA = build_schema(
    plant=TEXT, component=INT, anode=INT, variance_share=DOUBLE, loading=DOUBLE
)

# Profile values are close to 1, so a variance below this is floating-point error.
_VARIANCE_EPSILON = 1e-26


def compute_principal_components(
    wide_df: DataFrame,
    plants: DataFrame,
    num_components: int = 3,
    min_seconds: int = 30,
) -> DataFrame:
    """Compute the principal components of each plant's profiles, ranked by descending variance.

    Spark aggregates the profiles into one covariance matrix per plant, and only that matrix is
    decomposed. Each component's largest-magnitude loading is positive.
    """

    def decompose(moments: pd.DataFrame) -> pd.DataFrame:
        anode_count = moments["b"].max() + 1
        covariance = np.zeros((anode_count, anode_count))
        covariance[moments["a"], moments["b"]] = moments["co_moment"] / moments["n"]
        total_variance = np.trace(covariance)
        if total_variance < _VARIANCE_EPSILON:
            return pd.DataFrame(columns=_COMPONENT_SCHEMA.names)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        return pd.concat(
            pd.DataFrame(
                {
                    "plant": moments["plant"].iloc[0],
                    "component": rank,
                    "anode": np.arange(1, anode_count + 1),
                    "variance_share": max(eigenvalues[-rank], 0.0) / total_variance,
                    "loading": _normalize_sign(eigenvectors[:, -rank]),
                }
            )
            for rank in range(1, num_components + 1)
        )

    moments = compute_pairwise_moments(
        compute_current_profiles(wide_df, plants), ["plant"], ANODE_KINDS
    )
    eligible_moments = moments.where(col("n") >= min_seconds)
    return eligible_moments.groupBy("plant").applyInPandas(decompose, _COMPONENT_SCHEMA)


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Flip the vector's sign if needed so that its first largest-magnitude entry is positive."""
    magnitudes = np.abs(vector)
    max_index = np.argmax(magnitudes >= magnitudes.max() - 1e-12)
    return vector if vector[max_index] > 0 else -vector
