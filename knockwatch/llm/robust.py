"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

Each concentration step (Rousseeuw and Van Driessen, 1999) selects the points nearest to the current
estimate and computes their mean and covariance. Points are pre-aggregated into narrow distance bins before
the shuffle, so a step never sorts them and costs the same for one large group as for many small ones. The
identity matrix is added to every covariance, as in the regularised estimator of Boudt et al. (2020), so a
feature that is constant within a group cannot make it singular. Callers must scale each feature so that
a spread of 1 is negligible.
"""

import warnings
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.llm.batches import materialise_to_storage
from knockwatch.operators.joins import skew_join, broadcast_if_small

SUPPORT = 0.7
MAX_STEPS = 20
_LOG_DETERMINANT_TOLERANCE = 0.02
_BINS_PER_DOUBLING = 16


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    min_points: int,
    support_fraction: float = SUPPORT,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Estimate the ``centre`` and scatter of each ``group`` from ``support_fraction`` of its ``point`` vectors.

    The scatter matrix is returned as the rows of its Cholesky ``factor``, scaled for consistency under a
    normal distribution. Groups with fewer than ``min_points`` are omitted. Estimates that have not converged
    after ``max_steps`` are returned as they are, with a warning.
    """
    axes = range(dimensions)
    # Round to limit the number of distinct values that the exact median holds in memory.
    medians = F.array(*[F.median(F.round(F.get("point", i), 1)) for i in axes])
    initial_centres = points.groupBy("group").agg(
        medians.alias("centre"), F.count("*").alias("size")
    )
    identity = F.lit([[float(i == j) for j in range(i + 1)] for i in axes])
    initial_centres = initial_centres.where(F.col("size") >= min_points).drop("size")
    estimates = materialise_to_storage(
        initial_centres.withColumns(
            {"factor": identity, "log_determinant": F.lit(float("inf"))}
        )
    )
    for _ in range(max_steps):
        estimates = materialise_to_storage(
            _concentration_step(points, estimates, dimensions, support_fraction)
        )
        if estimates.where(F.col("gain") > _LOG_DETERMINANT_TOLERANCE).isEmpty():
            break
    else:
        warnings.warn(
            f"Some robust estimates had not settled after {max_steps} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    return estimates.select("group", "centre", "factor", "log_determinant")


def with_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add the Mahalanobis ``squared_distance`` from ``point`` to ``centre``, using the Cholesky ``factor``."""
    whitened_cols = [f"whitened_{i}" for i in range(dimensions)]
    for i, name in enumerate(whitened_cols):
        solved_terms = "".join(
            f" - factor[{i}][{j}] * {whitened_cols[j]}" for j in range(i)
        )
        df = df.withColumn(
            name, F.expr(f"(point[{i}] - centre[{i}]{solved_terms}) / factor[{i}][{i}]")
        )
    return df.withColumn(
        "squared_distance",
        F.expr(" + ".join(f"{name} * {name}" for name in whitened_cols)),
    ).drop(*whitened_cols)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile by treating the variable's cube root as normal (Wilson-Hilferty)."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    axes = range(dimensions)
    moments = {f"mean_{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"product_{i}_{j}": f"point[{i}] * point[{j}]"
        for j, i in combinations_with_replacement(axes, 2)
    }

    distances = with_distance(
        skew_join(points, broadcast_if_small(estimates), ["group"]), dimensions
    )
    distance_bin = F.floor(
        F.log2(F.col("squared_distance") + 0.01) * _BINS_PER_DOUBLING
    )
    bin_stats = distances.groupBy("group", distance_bin.alias("ring")).agg(
        F.count("*").alias("size"),
        F.max("log_determinant").alias("before"),
        *[F.expr(f"sum({term})").alias(name) for name, term in moments.items()],
    )
    group_window = Window.partitionBy("group")
    remaining_support = (
        support_fraction * F.sum("size").over(group_window)
        - F.sum("size").over(group_window.orderBy("ring"))
        + F.col("size")
    )
    support_bins = bin_stats.withColumn(
        "share", F.least(remaining_support / F.col("size"), F.lit(1.0))
    ).where("share > 0")
    means = [
        F.expr(f"sum(share * {name}) / sum(share * size)").alias(name)
        for name in moments
    ]
    group_stats = support_bins.groupBy("group").agg(
        F.max("before").alias("before"), *means
    )

    cutoff = chi_square_quantile(support_fraction, dimensions)
    consistency_factor = support_fraction / _wilson_hilferty_distribution(
        dimensions + 2
    ).cdf((cutoff / (dimensions + 2)) ** (1 / 3))

    def build_residual_sql(i: int, j: int) -> str:
        covariance = f"{consistency_factor}D * (product_{i}_{j} - mean_{i} * mean_{j}) + {int(i == j)}"
        return covariance + "".join(
            f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j)
        )

    for j in axes:
        pivot = f"sqrt({build_residual_sql(j, j)})"
        group_stats = group_stats.selectExpr(
            "*",
            *[
                f"({build_residual_sql(i, j)}) / {pivot} AS factor_{i}_{j}"
                for i in axes[j:]
            ],
        )
    log_determinant = F.expr(" + ".join(f"2 * ln(factor_{i}_{i})" for i in axes))
    return group_stats.select(
        "group",
        F.array(*[f"mean_{i}" for i in axes]).alias("centre"),
        F.array(
            *[F.array(*[f"factor_{i}_{j}" for j in range(i + 1)]) for i in axes]
        ).alias("factor"),
        log_determinant.alias("log_determinant"),
        (F.col("before") - log_determinant).alias("gain"),
    )
