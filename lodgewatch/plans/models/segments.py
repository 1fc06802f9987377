"""Cluster zips by offence distribution using k-means.

Offence codes are free text with unbounded cardinality, so distributions and centroids are kept as sparse (code, share)
rows. Spark computes their dot products, and only those are collected to the driver: a few values for each of at most
100,000 zips.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewatch.operators.combine import join_by_zip
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

NUM_SEGMENTS = 4
MIN_CRIMES = 50

# K-means can converge to a poor local optimum, so keep the best of several runs. All runs share each data pass.
NUM_INITIALIZATIONS = 5
MAX_ITERATIONS = 1000

# Round squared distances to remove floating-point noise that depends on task completion order.
_DECIMALS = 13


class _OffenceDistributions:
    """Offence code distributions for zips with at least `min_crimes` typed crimes, sorted by zip code."""

    def __init__(self, crimes: DataFrame, min_crimes: int):
        counts = materialize(
            crimes.groupBy("zip_code", "crime_code").count().dropna(), "offence-counts"
        )
        zips = counts.groupBy("zip_code").agg(
            F.sum("count").alias("crimes"), F.sum(F.pow("count", 2)).alias("squares")
        )
        zips = zips.filter(F.col("crimes") >= min_crimes)
        shares = join_by_zip(counts, zips).selectExpr(
            "zip_code", "crime_code", "count / crimes AS share"
        )
        self._shares = materialize(shares, "mixes")
        self.zips = zips.toArrow().sort_by("zip_code")
        self._squares = (
            self.zips["squares"].to_numpy()
            / self.zips["crimes"].to_numpy().astype(float) ** 2
        )

    def squared_distances(self, membership: np.ndarray) -> np.ndarray:
        """Return squared distances from each zip to each centroid, given the cluster mask `membership[zip, ...]`."""
        weights = (membership / np.maximum(membership.sum(axis=0), 1)).reshape(
            len(membership), -1
        )
        cluster_cols = [f"group_{index}" for index in range(weights.shape[1])]
        weights_table = pa.table(
            {"zip_code": self.zips["zip_code"], **dict(zip(cluster_cols, weights.T))}
        )
        weighted = join_by_zip(
            self._shares, self._shares.sparkSession.createDataFrame(weights_table)
        )
        code_window = Window.partitionBy("crime_code")
        with_centroids = weighted.withColumns(
            {
                name: F.expr(f"sum(share * {name})").over(code_window)
                for name in cluster_cols
            }
        )
        dot_products_df = with_centroids.groupBy("zip_code").agg(
            *(F.expr(f"sum(share * {name})") for name in cluster_cols)
        )
        dot_products = np.column_stack(
            dot_products_df.toArrow().sort_by("zip_code").columns[1:]
        )
        distances = (
            self._squares[:, None]
            - 2 * dot_products
            + (weights * dot_products).sum(axis=0)
        )
        return np.where(
            membership.any(axis=0),
            np.abs(distances.round(_DECIMALS)).reshape(membership.shape),
            np.inf,
        )


def segment_zips(
    crimes: DataFrame, num_segments: int = NUM_SEGMENTS, min_crimes: int = MIN_CRIMES
) -> DataFrame:
    """Return the `segment` (numbered by lowest zip code) and centroid `distance` of each zip meeting `min_crimes`."""
    distributions = _OffenceDistributions(crimes, min_crimes)
    segment_ids = np.empty(0, np.int32)
    distances = np.empty(0)
    if len(distributions.zips):
        run_distances = _run_kmeans(
            distributions, _init_kmeans_plus_plus(distributions, num_segments)
        )
        best_distances = run_distances[
            :, run_distances.min(axis=2).sum(axis=0).round(9).argmin()
        ]
        _, first_indices, labels = np.unique(
            best_distances.argmin(axis=1), return_index=True, return_inverse=True
        )
        segment_ids = (first_indices.argsort().argsort()[labels] + 1).astype(np.int32)
        distances = np.sqrt(best_distances.min(axis=1))
    result = pa.table(
        [*distributions.zips.columns[:2], segment_ids, distances],
        ["zip_code", "crimes", "segment", "distance"],
    )
    return crimes.sparkSession.createDataFrame(result)


def _init_kmeans_plus_plus(
    distributions: _OffenceDistributions, num_segments: int
) -> np.ndarray:
    """Sample initial centroids with k-means++ and return squared distances to them, indexed by zip, run and segment."""
    rng = np.random.default_rng(1)
    num_zips = len(distributions.zips)
    membership = np.zeros((num_zips, NUM_INITIALIZATIONS, num_segments), bool)
    min_distances = np.ones((num_zips, NUM_INITIALIZATIONS))
    for segment in range(num_segments):
        for run in np.flatnonzero(min_distances.any(axis=0)):
            membership[
                rng.choice(
                    num_zips, p=min_distances[:, run] / min_distances[:, run].sum()
                ),
                run,
                segment,
            ] = True
        distances = distributions.squared_distances(membership)
        min_distances = distances.min(axis=2)
    return distances


def _run_kmeans(
    distributions: _OffenceDistributions, distances: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, reseeding an empty segment with the zip farthest from its centroid."""
    segment_ids = np.arange(distances.shape[2])
    previous_labels = None
    for _ in range(MAX_ITERATIONS):
        labels = distances.argmin(axis=2)
        min_distances = distances.min(axis=2)
        for run in np.flatnonzero(min_distances.any(axis=0)):
            for empty_segment in np.setdiff1d(segment_ids, labels[:, run])[:1]:
                labels[min_distances[:, run].argmax(), run] = empty_segment
        if np.array_equal(labels, previous_labels):
            return distances
        previous_labels = labels
        distances = distributions.squared_distances(labels[:, :, None] == segment_ids)
    raise ArithmeticError(f"The segments did not settle in {MAX_ITERATIONS} passes.")


def zip_crime_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zips with at least 50 reports into four segments by offence distribution."""
    return segment_zips(JobInputs(spark, data_dir).zipped_crimes)
