"""Per-group minimum covariance determinant (MCD) estimation, without sampling.

The MCD is the mean and covariance of the most concentrated half of a group, so outliers cannot
mask each other. A *concentration step* (C-step; Rousseeuw and Van Driessen 1999) re-estimates both
from the rows nearest to the current estimate, which lowers the determinant until it converges.

Each C-step is a single aggregation over all groups. It sums the rows' moments in narrow distance
bins (the ``shell`` column), and the nearest bins make up the half. A task therefore receives only
a few hundred bins per group, regardless of the group's row count.

Features must be scaled so that a deviation of one is always tolerated, and every covariance is
regularized by adding the identity matrix (Boudt et al. 2020). This keeps it nonsingular even for
near-constant features or very small groups.
"""

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.frames import broadcast_if
from logloom.sources.scratch import write_scratch

_BINS_PER_DOUBLING = 16
_MIN_BIN_DISTANCE = 1e-3
_MAX_BROADCAST_ESTIMATES = 20_000
_ESTIMATE_SCHEMA = (
    "centre array<double>, whitening array<double>, log_determinant double"
)

# Maps the bins' row counts, ordered by increasing distance, to the fraction of each bin to include.
BinSelector = Callable[[np.ndarray], np.ndarray]


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def with_robust_distances(
    df: DataFrame,
    n_features: int,
    support_fraction: float = 0.5,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``distance``: the Mahalanobis distance of ``features`` under the MCD of its ``group``.

    ``df`` is scanned once per C-step, so it should be materialized. Rows with null features are
    excluded from the fit and get a null distance. The estimate uses ``support_fraction`` of each
    group. C-steps start from both the medians and the means, and continue while a group's log
    determinant drops by more than ``tolerance``. The estimate with the lower determinant is then
    refitted on all of its inliers.
    """
    points = df.filter("features IS NOT NULL").select("group", "features")
    estimates, metrics = write_scratch(_compute_initial_estimates(points, n_features))
    can_broadcast = metrics["rows"] <= _MAX_BROADCAST_ESTIMATES

    def with_squared_distance(
        points: DataFrame, estimates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        joined = points.join(broadcast_if(can_broadcast, estimates), "group", how)
        return joined.withColumn("squared", _squared_distance(n_features))

    def select_nearest_bins(counts: np.ndarray) -> np.ndarray:
        support_size = math.floor(counts.sum() * support_fraction) + 1
        return np.clip((support_size - counts.cumsum() + counts) / counts, 0, 1)

    while metrics.get("moving", True):
        distances = with_squared_distance(points, estimates.filter("moving"))
        updated = _update_estimates(
            distances,
            n_features,
            select_nearest_bins,
            _consistency_factor(support_fraction, n_features),
        )
        improvement = F.col("earlier") - F.col("log_determinant")
        updated = updated.withColumn("moving", improvement > tolerance).drop("earlier")
        estimates, metrics = write_scratch(
            estimates.filter("NOT moving").unionByName(updated).hint("rebalance"),
            moving=F.count_if("moving"),
        )

    best = F.min(F.struct("log_determinant", "start", "centre", "whitening"))
    best_estimates = (
        estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")
    )
    inliers = with_squared_distance(points, best_estimates)
    inliers = inliers.filter(F.col("squared") <= chi_square_quantile(0.975, n_features))
    reweighted = _update_estimates(
        inliers, n_features, np.ones_like, _consistency_factor(0.975, n_features)
    )
    reweighted, _ = write_scratch(reweighted.select("group", "centre", "whitening"))
    return with_squared_distance(df, reweighted, "left").select(
        *df.columns, F.sqrt("squared").alias("distance")
    )


def _compute_initial_estimates(points: DataFrame, n_features: int) -> DataFrame:
    """Compute two initial estimates per group: median with IQR, and mean with standard deviation."""
    axes = range(n_features)
    quartiles = "array(0.25, 0.5, 0.75)"
    summary = points.groupBy("group").agg(
        *(
            F.expr(f"percentile_approx(features[{i}], {quartiles}, 500) AS q{i}")
            for i in axes
        ),
        *(F.expr(f"avg(features[{i}]) AS mean{i}") for i in axes),
        *(F.expr(f"stddev_pop(features[{i}]) AS deviation{i}") for i in axes),
    )

    def build_estimate(name: str, centre_template: str, spread_template: str) -> Column:
        scale_template = f"1 / hypot(1, {spread_template})"
        whitening = (
            scale_template.format(i) if i == j else "0D"
            for i, j in _lower_triangle(n_features)
        )
        return F.expr(
            f"struct('{name}' AS start, array({', '.join(map(centre_template.format, axes))}) AS centre,"
            f" array({', '.join(whitening)}) AS whitening)"
        )

    initial_estimates = F.array(
        build_estimate("median", "q{0}[1]", "(q{0}[2] - q{0}[0]) / 1.349"),
        build_estimate("mean", "mean{0}", "deviation{0}"),
    )
    return summary.select("group", F.inline(initial_estimates)).withColumns(
        {"log_determinant": F.lit(math.inf), "moving": F.lit(True)}
    )


def _update_estimates(
    df: DataFrame, n_features: int, select_bins: BinSelector, correction: float
) -> DataFrame:
    """Refit the estimate for each (group, start) from the bins chosen by ``select_bins``."""
    index_pairs = _lower_triangle(n_features)
    residuals = [f"(features[{i}] - centre[{i}])" for i in range(n_features)]
    terms = [
        "1D",
        *residuals,
        *(f"{residuals[i]} * {residuals[j]}" for i, j in index_pairs),
    ]
    distance_bin = F.floor(
        _BINS_PER_DOUBLING * F.log2(F.col("squared") + _MIN_BIN_DISTANCE)
    )
    bins = df.groupBy("group", "start", distance_bin.alias("shell")).agg(
        F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS moments"),
        F.expr(
            f"array({', '.join(f'max(centre[{i}])' for i in range(n_features))}) AS origin"
        ),
        F.max("log_determinant").alias("earlier"),
    )

    def fit_estimate(bins: pa.Table) -> pa.Table:
        moments = np.stack(bins.sort_by("shell")["moments"].to_numpy())
        totals = select_bins(moments[:, 0]) @ moments
        mean_shift, second_moments = np.split(totals[1:] / totals[0], [n_features])
        covariance = np.zeros((n_features, n_features))
        lower_indices = np.tril_indices(n_features)
        covariance[lower_indices] = covariance.T[lower_indices] = second_moments
        covariance -= np.outer(mean_shift, mean_shift)
        cholesky_factor = np.linalg.cholesky(
            correction * covariance + np.eye(n_features)
        )
        return pa.table(
            {
                **{name: bins[name][:1] for name in ("group", "start", "earlier")},
                "centre": [mean_shift + bins["origin"][0].as_py()],
                "whitening": [np.linalg.inv(cholesky_factor)[lower_indices]],
                "log_determinant": [2 * np.log(cholesky_factor.diagonal()).sum()],
            }
        )

    group_type = df.schema["group"].dataType.simpleString()
    schema = f"`group` {group_type}, start string, earlier double, {_ESTIMATE_SCHEMA}"
    return bins.groupBy("group", "start").applyInArrow(fit_estimate, schema)


def _squared_distance(n_features: int) -> Column:
    terms_by_row = [[] for _ in range(n_features)]
    for flat_index, (i, j) in enumerate(_lower_triangle(n_features)):
        terms_by_row[i].append(
            f"whitening[{flat_index}] * (features[{j}] - centre[{j}])"
        )
    return F.expr(" + ".join(f"pow({' + '.join(terms)}, 2)" for terms in terms_by_row))


def _consistency_factor(fraction: float, n_features: int) -> float:
    """Return the factor that corrects a covariance fitted on the central ``fraction`` of normal data."""
    degrees_of_freedom = n_features + 2
    variance = 2 / (9 * degrees_of_freedom)
    cube_root = (chi_square_quantile(fraction, n_features) / degrees_of_freedom) ** (
        1 / 3
    )
    return fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


def _lower_triangle(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]
