"""Clustering configuration and the fitted model."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from panelfolio.kernels.components import (
    Projection,
    ProjectionScoreCache,
    Spread,
    validate_variance,
)
from panelfolio.kernels.kmeans import (
    SEED_ROUNDS,
    PassGenerator,
    Points,
    answer_here,
    nearest,
    plan_passes,
)
from panelfolio.kernels.tracking import TrackedPoints

# Below this many points, recomputing all distances in each pass is faster than incremental tracking.
TRACKED_POINTS = 4096

# Schema of a serialised model. Matrices are flattened in row-major order.
MODEL_SCHEMA = (
    "mean array<double>, axes array<double>, centres array<double>, numbers array<int>, "
    "explained double, min_history int"
)


class ClusterModel(NamedTuple):
    """A fitted model: centres in the projected space, and the cluster number of each.

    It applies to points whose history is at least ``min_history``.
    """

    projection: Projection
    centres: np.ndarray
    numbers: np.ndarray
    min_history: int

    def label(self, features: np.ndarray) -> np.ndarray:
        """Return the cluster number of each row's nearest centre."""
        return self.label_scores(self.projection.scores(features))

    def label_scores(self, scores: np.ndarray) -> np.ndarray:
        """Like :meth:`label`, but for rows that are already projected."""
        return self.numbers.take(nearest(scores, self.centres))

    def fingerprint(self) -> tuple:
        """Return a hashable key. Models with equal keys assign identical labels."""
        arrays = self.projection.mean, self.projection.axes, self.centres, self.numbers
        return self.min_history, *(values.tobytes() for values in arrays)

    def to_record(self) -> dict:
        """Serialise the model to a row matching ``MODEL_SCHEMA``."""
        mean, axes, explained = self.projection
        arrays = {
            "mean": mean,
            "axes": axes,
            "centres": self.centres,
            "numbers": self.numbers,
        }
        lists = {name: values.ravel().tolist() for name, values in arrays.items()}
        return {**lists, "explained": explained, "min_history": self.min_history}

    @classmethod
    def from_record(cls, record: Mapping) -> "ClusterModel":
        """Deserialise a model from the output of :meth:`to_record`."""
        mean = np.array(record["mean"])
        cluster_numbers = np.array(record["numbers"])
        axes = np.reshape(record["axes"], (-1, len(mean)))
        centres = np.reshape(record["centres"], (len(cluster_numbers), len(axes)))
        return cls(
            Projection(mean, axes, record["explained"]),
            centres,
            cluster_numbers,
            record["min_history"],
        )


@dataclass(frozen=True)
class FitConfig:
    """Configuration for one k-means fit.

    If ``variance`` is set, the fit uses the principal components that explain that fraction of the variance.
    It converges when at most a fraction ``tolerance`` of the points is closer to another cluster's mean.
    """

    n_clusters: int
    variance: float | None = None
    min_history: int = 0
    tolerance: float = 0.005
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_clusters < 1:
            raise ValueError(
                f"The number of clusters must be at least 1: {self.n_clusters}"
            )
        if self.variance is not None:
            validate_variance(self.variance)

    def passes(self, projection: Projection) -> PassGenerator:
        """Return the generator of k-means passes over the projected points."""
        return plan_passes(
            self.n_clusters, len(projection.axes), self.seed, self.tolerance
        )

    def run(
        self, features: np.ndarray, ids: np.ndarray, spread: Spread
    ) -> ClusterModel:
        """Fit a model on in-memory feature vectors."""
        return next(run_fits([self], features, ids, spread))

    def model(
        self, projection: Projection, centres: np.ndarray, min_ids: np.ndarray
    ) -> ClusterModel:
        """Build a model from fitted centres, numbering clusters by their minimum member id."""
        return ClusterModel(
            projection, centres, min_ids.argsort().argsort(), self.min_history
        )


def run_fits(
    configs: Iterable[FitConfig], features: np.ndarray, ids: np.ndarray, spread: Spread
) -> Iterator[ClusterModel]:
    """Fit one model per config on the same vectors, reusing projection scores and random draws.

    Configs whose variance thresholds select the same components share a single cached clustering.
    """
    scores = ProjectionScoreCache(features)
    draws = lru_cache(SEED_ROUNDS + 1)(Points(features, ids).waits)
    results = {}
    for config in configs:
        projection = spread.projection(config.variance)
        key = (
            config.variance is None,
            len(projection.axes),
            config.n_clusters,
            config.seed,
            config.tolerance,
        )
        if key not in results:
            if len(ids) < TRACKED_POINTS:
                points = Points(scores.under(projection), ids)
            else:
                points = TrackedPoints(scores.under(projection), ids, draws)
            results[key] = answer_here(config.passes(projection), points)
            del points
        yield config.model(projection, *results[key])
